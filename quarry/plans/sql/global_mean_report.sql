-- Count, mean and two-decimal mean of all valid scores.
WITH s AS (SELECT CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS rating FROM review_flat WHERE (regexp_full_match(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(regexp_replace(score, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5)),
c AS (SELECT count(*) AS n, avg(rating) AS m, (CAST(floor((CAST(sum(CAST(round(rating * 10000000000) AS HUGEINT)) AS HUGEINT) * 200 + CAST(count(*) * 10000000000 AS HUGEINT)) / (2 * CAST(count(*) * 10000000000 AS HUGEINT))) AS BIGINT)) AS cents FROM s)
SELECT n AS review_count, m AS mean_rating, (CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0')) AS mean_text FROM c
