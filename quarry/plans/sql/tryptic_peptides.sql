-- Sequences marked after every K and R, the marks before a P taken back, and split at the others.
WITH cut AS (
  SELECT line_id, unnest(string_split(replace(regexp_replace(split_part(line, 'Ä', 2), '([KR])', '\1' || chr(1), 'g'), chr(1) || 'P', 'P'), chr(1))) AS peptide
  FROM protein_lines WHERE position('Ä' IN line) > 0)
SELECT peptide, count(*) AS count, count(DISTINCT line_id) AS sequence_count, min(line_id) AS first_line_id
FROM cut WHERE peptide <> '' GROUP BY peptide
