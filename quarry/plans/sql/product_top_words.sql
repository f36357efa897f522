-- Ten most frequent words per product's review texts.
WITH w AS (
  SELECT CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS INTEGER) AS product_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
  FROM review_flat WHERE (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647)),
c AS (SELECT product_id, word, count(*) AS count FROM w GROUP BY product_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY count DESC, encode(word) ASC) AS rank FROM c)
SELECT product_id, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
