-- Flat reviews from the dump with first-seen integer ids.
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
                CAST(first_record_no AS BIGINT) AS first_record_no FROM seen),
flat AS (
  SELECT n.record_no,
         max(CASE WHEN f.key = 'product/productId' THEN f.value END) AS product_id,
         max(CASE WHEN f.key = 'product/title' THEN f.value END) AS title,
         max(CASE WHEN f.key = 'product/price' THEN f.value END) AS price,
         max(CASE WHEN f.key = 'review/userId' THEN f.value END) AS user_id,
         max(CASE WHEN f.key = 'review/profileName' THEN f.value END) AS profile_name,
         max(CASE WHEN f.key = 'review/helpfulness' THEN f.value END) AS helpfulness,
         max(CASE WHEN f.key = 'review/score' THEN f.value END) AS rating,
         max(CASE WHEN f.key = 'review/time' THEN f.value END) AS time,
         max(CASE WHEN f.key = 'review/summary' THEN f.value END) AS summary,
         max(CASE WHEN f.key = 'review/text' THEN f.value END) AS text
  FROM n LEFT JOIN firsts f ON f.record_no = n.record_no GROUP BY n.record_no)
SELECT CAST(f.record_no AS BIGINT) AS record_no, p.id AS product_id, f.title, f.price, u.id AS user_id, f.profile_name, f.helpfulness,
       CASE WHEN regexp_full_match(f.rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f.rating AS DOUBLE) END AS rating, f."time", f.summary, f.text
FROM flat f LEFT JOIN dict p ON p.kind = 'product' AND p.value = f.product_id
            LEFT JOIN dict u ON u.kind = 'user' AND u.value = f.user_id
