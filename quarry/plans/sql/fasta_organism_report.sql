-- Entries, distinct accessions and residues of each organism named in FASTA headers.
WITH marked AS (
  SELECT file, line_no, line, starts_with(line, '>') AS hdr,
         sum(CASE WHEN starts_with(line, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file ORDER BY line_no) AS entries
  FROM fasta_lines),
entries AS (
  SELECT file, entries - 1 AS entry_no,
         max(CASE WHEN hdr THEN regexp_replace(substr(line, 2), '[\s\x{0B}\x{85}\pZ]+$', '') END) AS header,
         coalesce(string_agg(CASE WHEN NOT hdr THEN regexp_replace(line, '[\s\x{0B}\x{85}\pZ]+', '', 'g') END, '' ORDER BY line_no), '') AS sequence
  FROM marked WHERE entries > 0 GROUP BY file, entries),
named AS (
  SELECT CASE WHEN contains(header, ' OS=') THEN regexp_extract(header, '(?s) OS=(.*?)( [A-Z]{2}=|\z)', 1) END AS organism,
         CASE WHEN contains(header, '|') THEN split_part(header, '|', 2) END AS accession,
         length(sequence) AS residues
  FROM entries)
SELECT organism, count(*) AS entries, count(DISTINCT accession) AS accessions,
       count(*) FILTER (residues = 0) AS empty_entries, CAST(sum(residues) AS BIGINT) AS residues,
       sum(residues) / count(*) AS mean_length
FROM named GROUP BY organism
