-- Tokens split at single spaces with trailing empty tokens dropped; '' keeps one empty token.
WITH t AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM corpus_lines),
a AS (SELECT file, line_no,
        CASE WHEN text = '' THEN ['']
             WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[])
             ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM t)
SELECT file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_index, unnest(toks) AS word FROM a
WHERE len(toks) > 0
