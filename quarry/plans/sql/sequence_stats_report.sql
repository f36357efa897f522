-- Composition report, rarest first, with half-up two-decimal shares.
WITH seqs AS (
  SELECT line_id, split_part(line, 'Ä', 1) AS header, split_part(line, 'Ä', 2) AS sequence
  FROM protein_lines WHERE position('Ä' IN line) > 0),
chars AS (SELECT line_id, unnest(string_split(sequence, '')) AS residue, CAST(generate_subscripts(string_split(sequence, ''), 1) - 1 AS INTEGER) AS position
          FROM seqs WHERE sequence <> ''),
counts AS (SELECT residue, count(*) AS count FROM chars GROUP BY residue),
freqs AS (SELECT residue, count, (SELECT sum(count) FROM counts) AS total, count / (SELECT sum(count) FROM counts) AS frequency FROM counts),
c AS (SELECT *, CAST(floor((CAST(count AS HUGEINT) * 200 + CAST(total AS HUGEINT)) / (2 * CAST(total AS HUGEINT))) AS BIGINT) AS cents FROM freqs)
SELECT CAST(row_number() OVER (ORDER BY frequency, residue) AS INTEGER) AS rank, residue, count, frequency, (CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0')) AS frequency_text FROM c
