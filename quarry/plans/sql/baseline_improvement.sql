-- Stand-in predictor's test RMSE against the mean baseline.
WITH ratings AS (
  SELECT line_id, CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS user_id, CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS product_id,
         CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS rating
  FROM review_flat
  WHERE (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5)),
numbered AS (SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS row_id FROM ratings),
labelled AS (
  SELECT *, CASE WHEN row_id % 10 < 4 THEN 'train' WHEN row_id % 10 < 6 THEN 'validation' WHEN row_id % 10 >= 7 THEN 'test' END AS split
  FROM numbered),
three AS (SELECT * FROM labelled WHERE split IS NOT NULL),
pm AS (SELECT product_id, avg(rating) AS product_mean FROM three WHERE split = 'train' GROUP BY product_id),
m AS (SELECT avg(rating) AS m FROM three WHERE split IN ('train', 'validation')),
b AS (SELECT sqrt(avg((rating - m) ^ 2)) AS b FROM three, m WHERE split = 'test'),
s AS (SELECT count(*) AS n, sqrt(avg((product_mean - rating) ^ 2)) AS rmse FROM three JOIN pm USING (product_id) WHERE split = 'test')
SELECT n AS n_scored, rmse, b AS baseline_rmse, CASE WHEN b = 0 THEN NULL ELSE (b - rmse) / b * 100 END AS improvement_pct FROM s, b
