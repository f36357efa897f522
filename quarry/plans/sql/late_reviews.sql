-- Rows more than 30 days behind the latest earlier review time.
WITH t AS (SELECT line_id, TRY_CAST(regexp_replace("time", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS BIGINT) AS secs FROM review_flat WHERE regexp_full_match(regexp_replace("time", '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[0-9]+')),
m AS (SELECT line_id, secs, max(secs) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t WHERE secs IS NOT NULL)
SELECT line_id, secs AS "time", prev AS max_earlier_time, (prev - secs) / 86400.0 AS lag_days FROM m WHERE prev - secs > 2592000
