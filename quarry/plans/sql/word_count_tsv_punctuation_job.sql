-- Count of punctuation-separated tokens of the first tab field.
WITH f AS (SELECT split_part(regexp_replace(line, '\r$', ''), chr(9), 1) AS field FROM corpus_lines),
w AS (SELECT unnest(regexp_extract_all(field, '[^ ",()*]+')) AS word FROM f)
SELECT word, count(*) AS count FROM w GROUP BY word
