-- Tokens split at every single space, all empty tokens kept.
WITH t AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM corpus_lines),
a AS (SELECT file, line_no, CASE WHEN text = '' THEN [''] ELSE string_split(text, ' ') END AS toks FROM t)
SELECT file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_index, unnest(toks) AS word FROM a
