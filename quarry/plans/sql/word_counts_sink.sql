-- White-space token counts rendered in the three output layouts.
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines) GROUP BY word)
SELECT 'spark' AS layout, '(' || word || ',' || n || ')' AS line FROM c
UNION ALL SELECT 'hadoop', word || chr(9) || n FROM c
UNION ALL SELECT 'pig', n || chr(9) || word FROM c
