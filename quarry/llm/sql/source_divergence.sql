WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
    FROM documents
), tokens AS (
    SELECT id, lang, source,
        unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), known AS (
    SELECT lang, term, count(*) AS in_lang FROM tokens GROUP BY lang, term HAVING count(DISTINCT id) >= 10
), sizes AS (
    SELECT lang, count(*) AS v, sum(in_lang) AS n FROM known GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM tokens SEMI JOIN known USING (lang, term) GROUP BY ALL
), groups AS (
    SELECT g.lang, g.source, coalesce(sum(c.n), 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN counts c USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS found,
        1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (g.n + 2 * s.v)::HUGEINT AS p,
        1 + 1000000000::HUGEINT * (k.in_lang + 2) // (s.n + 2 * s.v)::HUGEINT AS q
    FROM groups g JOIN known k USING (lang) JOIN sizes s USING (lang) LEFT JOIN counts c USING (lang, source, term)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE found > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
