-- Every start at which the next four residues fit the N-glycosylation site.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0),
places AS (SELECT *, unnest(range(length(sequence))) AS position FROM seqs)
SELECT line_id, CASE WHEN position('|' IN header) > 0 THEN split_part(header, '|', 2) END AS accession,
  CAST(position AS INT) AS position, substr(sequence, position + 1, 4) AS matched
FROM places WHERE regexp_full_match(substr(sequence, position + 1, 4), 'N[^P][ST][^P]', 's')
