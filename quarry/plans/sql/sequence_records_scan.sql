-- Header and sequence of lines holding the separator.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0)
SELECT * FROM seqs
