-- Counts of overlapping adjacent residue pairs over all sequences.
WITH seqs AS (
  SELECT split_part(line, 'Ä', 2) AS sequence FROM protein_lines WHERE position('Ä' IN line) > 0),
p AS (SELECT substr(sequence, i, 2) AS pair FROM seqs, generate_series(1, length(sequence) - 1) t(i) WHERE length(sequence) >= 2)
SELECT pair, count(*) AS count FROM p GROUP BY pair
