-- Counts of all stretches of three consecutive residues over all sequences.
WITH seqs AS (
  SELECT split_part(line, 'Ä', 2) AS sequence FROM protein_lines WHERE position('Ä' IN line) > 0),
k AS (SELECT substr(sequence, i, 3) AS kmer FROM seqs, generate_series(1, length(sequence) - 2) t(i) WHERE length(sequence) >= 3)
SELECT kmer, count(*) AS count FROM k GROUP BY kmer
