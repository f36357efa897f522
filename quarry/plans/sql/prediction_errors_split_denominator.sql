-- Legacy errors divided by the validation size.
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
v AS (SELECT user_id, product_id, rating, product_mean AS prediction FROM three JOIN pm USING (product_id) WHERE split = 'validation'),
j AS (SELECT a.rating, b.prediction FROM v a JOIN v b ON a.user_id = b.user_id AND a.product_id = b.product_id),
d AS (SELECT count(*) AS d FROM three WHERE split = 'validation')
SELECT (SELECT count(*) FROM j) AS n_joined, d AS denominator,
       (SELECT sum(abs(prediction - rating)) FROM j) / d AS mae,
       sqrt((SELECT sum((prediction - rating) ^ 2) FROM j) / d) AS rmse FROM d
