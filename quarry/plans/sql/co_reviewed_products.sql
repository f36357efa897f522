-- The ten products that share most users with each product, from all pairs.
WITH ratings AS (
  SELECT line_id, CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS user_id, CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS product_id,
         CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS rating
  FROM review_flat
  WHERE (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) AND (regexp_full_match(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5)),
rated AS (SELECT DISTINCT user_id, product_id FROM ratings),
sizes AS (SELECT product_id, count(*) AS n FROM rated GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_users
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL),
scored AS (
  SELECT p.*, common_users / (s.n + o.n - common_users) AS similarity
  FROM pairs p JOIN sizes s USING (product_id) JOIN sizes o ON o.product_id = p.other_product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank FROM scored)
SELECT product_id, CAST(rank AS INT) AS rank, other_product_id, common_users, similarity FROM ranked WHERE rank <= 10
