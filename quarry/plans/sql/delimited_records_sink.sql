-- Flat review lines joined by U+000E, rows with layout-breaking cells left out.
SELECT line_id, coalesce(product, '') || chr(14) || coalesce(title, '') || chr(14) || coalesce(price, '') || chr(14) || coalesce("user", '') || chr(14) || coalesce(profile_name, '') || chr(14) || coalesce(helpfulness, '') || chr(14) || coalesce(score, '') || chr(14) || coalesce("time", '') || chr(14) || coalesce(summary, '') || chr(14) || coalesce(text, '') AS line
FROM review_flat WHERE NOT (coalesce(regexp_matches(product, '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches(title, '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches(price, '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches("user", '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches(profile_name, '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches(helpfulness, '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches(score, '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches("time", '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches(summary, '[\x{0E}\r\n]'), false) OR coalesce(regexp_matches(text, '[\x{0E}\r\n]'), false))
