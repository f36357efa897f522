-- Residue counts and shares within each sequence.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0),
chars AS (SELECT line_id, unnest(string_split(sequence, '')) AS residue, CAST(generate_subscripts(string_split(sequence, ''), 1) - 1 AS INTEGER) AS position
          FROM seqs WHERE sequence <> '')
SELECT c.line_id, c.residue, count(*) AS count, count(*) / length(s.sequence) AS frequency
FROM chars c JOIN seqs s USING (line_id) GROUP BY c.line_id, c.residue, s.sequence
