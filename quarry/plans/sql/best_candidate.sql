-- Blend of product and global train means with the lowest validation RMSE.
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
g AS (SELECT avg(rating) AS g FROM three WHERE split = 'train'),
w AS (SELECT * FROM (VALUES (0, 0.0), (1, 0.25), (2, 0.5), (3, 0.75), (4, 1.0)) t(candidate, weight)),
e AS (SELECT candidate, weight, count(*) AS n_scored, avg(abs(weight * product_mean + (1 - weight) * g - rating)) AS mae,
             sqrt(avg((weight * product_mean + (1 - weight) * g - rating) ^ 2)) AS rmse
      FROM three JOIN pm USING (product_id), g, w WHERE split = 'validation' GROUP BY candidate, weight)
SELECT CAST(candidate AS INTEGER) AS candidate, CAST(weight AS DOUBLE) AS weight, n_scored, mae, rmse
FROM e WHERE rmse IS NOT NULL AND NOT isnan(rmse) ORDER BY rmse, candidate LIMIT 1
