-- Helpful and total votes per product.
WITH v AS (
  SELECT CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS product_id,
         TRY_CAST(split_part(regexp_replace(helpfulness, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '/', 1) AS BIGINT) AS helpful, TRY_CAST(split_part(regexp_replace(helpfulness, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '/', 2) AS BIGINT) AS total
  FROM review_flat WHERE (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND regexp_full_match(regexp_replace(helpfulness, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+/[0-9]+')),
ok AS (SELECT * FROM v WHERE helpful <= total)
SELECT product_id, count(*) AS review_count, count(*) FILTER (WHERE total > 0) AS voted_count,
       sum(helpful) AS helpful_votes, sum(total) AS total_votes,
       CASE WHEN sum(total) = 0 THEN NULL ELSE sum(helpful) / sum(total) END AS helpful_share
FROM ok GROUP BY product_id
