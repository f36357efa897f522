-- Final streaming word counts: white-space token counts over all lines.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT word, count(*) AS count FROM w GROUP BY word
