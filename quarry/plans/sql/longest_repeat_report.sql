-- Six proteins with the longest runs, from lines with a separator and an accession.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0),
chars AS (SELECT line_id, unnest(string_split(sequence, '')) AS residue, CAST(generate_subscripts(string_split(sequence, ''), 1) - 1 AS INTEGER) AS position
          FROM seqs WHERE sequence <> ''),
islands AS (SELECT *, position - row_number() OVER (PARTITION BY line_id, residue ORDER BY position) AS island FROM chars),
runs AS (SELECT line_id, count(*) AS n, min(position) AS first_pos FROM islands GROUP BY line_id, residue, island),
best AS (SELECT line_id, max(n) AS longest_run, max(n - CASE WHEN first_pos > 0 THEN 1 ELSE 0 END) AS legacy_run FROM runs GROUP BY line_id),
lr AS (SELECT s.line_id, CASE WHEN position('|' IN header) > 0 THEN split_part(header, '|', 2) END AS accession, CAST(coalesce(b.longest_run, 0) AS INTEGER) AS longest_run,
              CAST(coalesce(b.legacy_run, 0) AS INTEGER) AS legacy_run
       FROM seqs s LEFT JOIN best b USING (line_id))
SELECT CAST(row_number() OVER (ORDER BY longest_run DESC, accession, line_id) AS INTEGER) AS rank, line_id, accession, longest_run
FROM lr WHERE accession IS NOT NULL ORDER BY longest_run DESC, accession, line_id LIMIT 6
