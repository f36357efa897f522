-- Groups of flat reviews equal in every cell.
SELECT min(line_id) AS first_line_id, count(*) AS copies, list(line_id ORDER BY line_id) AS line_ids
FROM review_flat GROUP BY product, title, price, "user", profile_name, helpfulness, score, "time", summary, text HAVING count(*) >= 2
