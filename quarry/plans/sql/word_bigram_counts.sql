-- Counts of adjacent white-space token pairs within each line.
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines),
p AS (SELECT toks[i] AS first, toks[i + 1] AS second FROM t, generate_series(1, len(toks) - 1) g(i) WHERE len(toks) >= 2)
SELECT first, second, count(*) AS count FROM p GROUP BY first, second
