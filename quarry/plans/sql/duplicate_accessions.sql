-- Accessions found on two or more lines.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0),
a AS (SELECT line_id, CASE WHEN position('|' IN header) > 0 THEN split_part(header, '|', 2) END AS accession, sequence FROM seqs)
SELECT accession, count(*) AS line_count, count(DISTINCT sequence) AS distinct_sequences, list(line_id ORDER BY line_id) AS line_ids
FROM a WHERE accession IS NOT NULL GROUP BY accession HAVING count(*) >= 2
