-- Per product: plain and helpful-vote-weighted mean rating.
WITH r AS (
  SELECT CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS product_id, CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS rating,
         TRY_CAST(split_part(regexp_replace(helpfulness, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '/', 1) AS BIGINT) AS helpful, TRY_CAST(split_part(regexp_replace(helpfulness, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '/', 2) AS BIGINT) AS total
  FROM review_flat WHERE (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5) AND regexp_full_match(regexp_replace(helpfulness, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+/[0-9]+'))
SELECT product_id, count(*) AS rating_count, avg(rating) AS mean_rating,
       CASE WHEN sum(helpful) = 0 THEN NULL ELSE sum(rating * helpful) / sum(helpful) END AS weighted_mean_rating
FROM r WHERE helpful <= total GROUP BY product_id
