-- Count of each single-space token after dropping trailing empty tokens.
WITH t AS (SELECT regexp_replace(line, '\r$', '') AS text FROM corpus_lines),
w AS (SELECT unnest(CASE WHEN text = '' THEN ['']
                         WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
