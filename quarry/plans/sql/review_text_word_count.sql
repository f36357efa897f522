-- White-space token counts over review bodies.
WITH w AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM review_flat WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM w GROUP BY word
