-- Maximal runs of characters other than space, tab, LF, CR and form feed.
WITH a AS (SELECT file, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines)
SELECT file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_index, unnest(toks) AS word FROM a
WHERE len(toks) > 0
