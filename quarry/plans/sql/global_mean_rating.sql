-- Count and mean of all ratings.
WITH ratings AS (
  SELECT line_id, CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS user_id, CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS product_id,
         CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS rating
  FROM review_flat
  WHERE (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5))
SELECT count(*) AS review_count, avg(rating) AS mean_rating FROM ratings
