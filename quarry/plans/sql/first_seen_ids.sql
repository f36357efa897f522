-- Dense ids of product and user values in order of first appearance.
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM review_dump),
m AS (SELECT *, regexp_full_match(text, '[\s\x{0B}\x{85}\pZ]*') AS sep FROM l),
g AS (SELECT *, sum(CASE WHEN sep THEN 1 ELSE 0 END) OVER (PARTITION BY file ORDER BY line_no) AS grp FROM m),
r AS (SELECT file, grp, min(line_no) AS first_line_no FROM g WHERE NOT sep GROUP BY file, grp),
n AS (SELECT *, row_number() OVER (ORDER BY file, first_line_no) - 1 AS record_no FROM r),
lines AS (
  SELECT n.record_no, g.file, g.line_no, g.text, position(':' IN g.text) AS colon
  FROM g JOIN n ON g.file = n.file AND g.grp = n.grp WHERE NOT g.sep),
kv AS (SELECT record_no, file, line_no, substr(text, 1, colon - 1) AS key,
              regexp_replace(substr(text, colon + 1), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS value FROM lines WHERE colon > 0),
firsts AS (SELECT record_no, key, arg_min(value, line_no) AS value FROM kv GROUP BY record_no, key),
seen AS (
  SELECT 'product' AS kind, value, min(record_no) AS first_record_no FROM firsts WHERE key = 'product/productId' GROUP BY value
  UNION ALL
  SELECT 'user', value, min(record_no) FROM firsts WHERE key = 'review/userId' GROUP BY value),
dict AS (SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY first_record_no) - 1 AS INTEGER) AS id,
                CAST(first_record_no AS BIGINT) AS first_record_no FROM seen)
SELECT * FROM dict
