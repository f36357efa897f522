WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), firsts AS (
    SELECT text, min(doc_id) AS first_id FROM docs GROUP BY text
), marks AS (
    SELECT doc_id, max((quality = 1)::INT) AS good, max((toxic = 1)::INT) AS toxic FROM labels GROUP BY doc_id
), fails AS (
    SELECT part, coalesce(good, 0) AS good, coalesce(toxic, 0) AS toxic, [
        len(words) < 50,
        100 * len(list_distinct(words)) < 65 * len(words),
        100 * len(regexp_replace(text, '[^A-Z]+', '', 'g')) > 5 * len(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(doc_id > first_id, false)
    ] AS f
    FROM docs JOIN firsts USING (text) LEFT JOIN marks USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), masks AS (
    SELECT part, f, count(*) AS n, sum(good) AS good, sum(toxic) AS toxic FROM fails GROUP BY part, f
), places AS (
    SELECT filter_order, step, substr(filter_order, step, 1) AS own, substr(filter_order, 1, step - 1) AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), events AS (
    SELECT part, filter_order, step, own, n, good, toxic,
        f[instr('ABCDE', own)] AS fails,
        (instr(before, 'A') > 0 AND f[1]) OR (instr(before, 'B') > 0 AND f[2]) OR (instr(before, 'C') > 0 AND f[3])
            OR (instr(before, 'D') > 0 AND f[4]) OR (instr(before, 'E') > 0 AND f[5]) AS gone,
        f[1]::INT + f[2]::INT + f[3]::INT + f[4]::INT + f[5]::INT AS n_fails
    FROM masks, places
), steps AS (
    SELECT part, filter_order, step, own,
        sum(CASE WHEN NOT gone AND NOT fails THEN n ELSE 0 END) AS kept,
        sum(CASE WHEN NOT gone AND fails THEN n ELSE 0 END) AS removed,
        sum(CASE WHEN gone AND fails THEN n ELSE 0 END) AS redundant,
        sum(CASE WHEN fails AND n_fails = 1 THEN n ELSE 0 END) AS unique_fails,
        sum(CASE WHEN NOT gone AND fails THEN good ELSE 0 END) AS good_lost,
        sum(CASE WHEN NOT gone AND fails THEN toxic ELSE 0 END) AS toxic_lost
    FROM events GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, own) AS shapley
FROM steps
