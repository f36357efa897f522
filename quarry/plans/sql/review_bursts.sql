-- Each product's seven days with the most ratings, the earliest of equals.
WITH ratings AS (
  SELECT line_id, CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS user_id, CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS product_id,
         CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS rating
  FROM review_flat
  WHERE (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5)),
t AS (SELECT r.line_id, TRY_CAST(regexp_replace(r."time", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) AS secs FROM review_flat r WHERE regexp_full_match(regexp_replace(r."time", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+')),
d AS (SELECT product_id, secs // 86400 AS day, count(*) AS n, sum(rating) AS total
      FROM ratings JOIN t USING (line_id) WHERE secs < 253402300800 GROUP BY ALL),
w AS (SELECT *, sum(n) OVER ahead AS burst, sum(total) OVER ahead AS burst_total FROM d
      WINDOW ahead AS (PARTITION BY product_id ORDER BY day RANGE BETWEEN CURRENT ROW AND 6 FOLLOWING)),
a AS (SELECT product_id, sum(n) AS review_count, sum(total) AS total FROM d GROUP BY product_id)
SELECT product_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS first_day, CAST(burst AS BIGINT) AS burst_count,
       burst_total / burst AS burst_mean_rating, CAST(review_count AS BIGINT) AS review_count, a.total / review_count AS mean_rating
FROM w JOIN a USING (product_id) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY burst DESC, day) = 1
