-- Maximal runs of characters other than space, double quote, comma, parentheses and asterisk.
WITH a AS (SELECT file, line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ ",()*]+') AS toks FROM corpus_lines)
SELECT file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_index, unnest(toks) AS word FROM a
WHERE len(toks) > 0
