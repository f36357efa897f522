-- Count of each single-space token (empty tokens included).
WITH t AS (SELECT regexp_replace(line, '\r$', '') AS text FROM corpus_lines),
w AS (SELECT unnest(CASE WHEN text = '' THEN [''] ELSE string_split(text, ' ') END) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
