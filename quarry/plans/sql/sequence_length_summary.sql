-- Count, empty count, total, range and mean of sequence lengths.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0)
SELECT count(*) AS sequences, count(*) FILTER (WHERE length(sequence) = 0) AS empty_sequences,
       CAST(coalesce(sum(length(sequence)), 0) AS BIGINT) AS total_residues, CAST(min(length(sequence)) AS BIGINT) AS min_length,
       CAST(max(length(sequence)) AS BIGINT) AS max_length, sum(length(sequence)) / count(*) AS mean_length FROM seqs
