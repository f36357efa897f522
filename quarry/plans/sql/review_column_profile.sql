-- What each column of the flat reviews lacks, how varied it is and its most frequent value.
WITH columns(position, column_name) AS (VALUES (0, 'product'), (1, 'title'), (2, 'price'), (3, 'user'), (4, 'profile_name'), (5, 'helpfulness'), (6, 'score'), (7, 'time'), (8, 'summary'), (9, 'text')),
cells AS (
  SELECT 0 AS position, 'product' AS column_name, "product" AS value, line_id FROM review_flat
  UNION ALL SELECT 1 AS position, 'title' AS column_name, "title" AS value, line_id FROM review_flat
  UNION ALL SELECT 2 AS position, 'price' AS column_name, "price" AS value, line_id FROM review_flat
  UNION ALL SELECT 3 AS position, 'user' AS column_name, "user" AS value, line_id FROM review_flat
  UNION ALL SELECT 4 AS position, 'profile_name' AS column_name, "profile_name" AS value, line_id FROM review_flat
  UNION ALL SELECT 5 AS position, 'helpfulness' AS column_name, "helpfulness" AS value, line_id FROM review_flat
  UNION ALL SELECT 6 AS position, 'score' AS column_name, "score" AS value, line_id FROM review_flat
  UNION ALL SELECT 7 AS position, 'time' AS column_name, "time" AS value, line_id FROM review_flat
  UNION ALL SELECT 8 AS position, 'summary' AS column_name, "summary" AS value, line_id FROM review_flat
  UNION ALL SELECT 9 AS position, 'text' AS column_name, "text" AS value, line_id FROM review_flat),
counts AS (SELECT position, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
top AS (
  SELECT position, value, n FROM counts
  QUALIFY row_number() OVER (PARTITION BY position ORDER BY n DESC, encode(value)) = 1),
stats AS (
  SELECT position, count(*) - count(value) AS nulls,
         count(*) FILTER (trim(value, chr(9) || chr(10) || chr(13) || ' ') = '') AS blanks,
         count(DISTINCT value) AS distinct_values, min(length(value)) AS min_length, max(length(value)) AS max_length
  FROM cells GROUP BY position)
SELECT position, column_name, coalesce(nulls, 0) AS nulls, coalesce(blanks, 0) AS blanks,
       coalesce(distinct_values, 0) AS distinct_values, min_length, max_length, value AS top_value, n AS top_count
FROM columns LEFT JOIN stats USING (position) LEFT JOIN top USING (position)
