-- Residue counts and shares over all FASTA entries.
WITH marked AS (
  SELECT file, line_no, line, starts_with(line, '>') AS hdr,
         sum(CASE WHEN starts_with(line, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file ORDER BY line_no) AS entries
  FROM fasta_lines),
entries AS (
  SELECT file, entries - 1 AS entry_no,
         max(CASE WHEN hdr THEN regexp_replace(substr(line, 2), '[\s\x{0B}\x{85}\pZ]+$', '') END) AS header,
         coalesce(string_agg(CASE WHEN NOT hdr THEN regexp_replace(line, '[\s\x{0B}\x{85}\pZ]+', '', 'g') END, '' ORDER BY line_no), '') AS sequence
  FROM marked WHERE entries > 0 GROUP BY file, entries),
chars AS (SELECT unnest(string_split(sequence, '')) AS residue FROM entries WHERE sequence <> ''),
c AS (SELECT residue, count(*) AS count FROM chars GROUP BY residue)
SELECT residue, count, count / (SELECT sum(count) FROM c) AS frequency FROM c
