-- One row per residue with its position.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0),
chars AS (SELECT line_id, unnest(string_split(sequence, '')) AS residue, CAST(generate_subscripts(string_split(sequence, ''), 1) - 1 AS INTEGER) AS position
          FROM seqs WHERE sequence <> '')
SELECT line_id, position, residue FROM chars
