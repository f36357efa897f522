-- Accession of each sequence (second pipe field).
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0)
SELECT line_id, CASE WHEN position('|' IN header) > 0 THEN split_part(header, '|', 2) END AS accession FROM seqs
