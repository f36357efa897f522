-- First failing check of each flat review row.
SELECT line_id, reason FROM (
  SELECT line_id, CASE
    WHEN product IS NULL OR title IS NULL OR price IS NULL OR "user" IS NULL OR profile_name IS NULL OR helpfulness IS NULL OR score IS NULL OR "time" IS NULL OR summary IS NULL OR text IS NULL THEN 'short'
    WHEN NOT (regexp_full_match(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace(product, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) THEN 'product'
    WHEN NOT (regexp_full_match(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]{1,10}') AND TRY_CAST(regexp_replace("user", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) <= 2147483647) THEN 'user'
    WHEN NOT (regexp_full_match(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5) THEN 'score'
    WHEN NOT regexp_full_match(regexp_replace("time", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+') THEN 'time'
    WHEN regexp_matches(product, '[\x{0E}\r\n]') OR regexp_matches(title, '[\x{0E}\r\n]') OR regexp_matches(price, '[\x{0E}\r\n]') OR regexp_matches("user", '[\x{0E}\r\n]') OR regexp_matches(profile_name, '[\x{0E}\r\n]') OR regexp_matches(helpfulness, '[\x{0E}\r\n]') OR regexp_matches(score, '[\x{0E}\r\n]') OR regexp_matches("time", '[\x{0E}\r\n]') OR regexp_matches(summary, '[\x{0E}\r\n]') OR regexp_matches(text, '[\x{0E}\r\n]') THEN 'delimiter'
  END AS reason FROM review_flat) WHERE reason IS NOT NULL
