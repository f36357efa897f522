-- Token counts under all four tokenisers, labelled by tokeniser.
WITH t AS (SELECT line, regexp_replace(line, '\r$', '') AS text FROM corpus_lines),
w AS (
  SELECT 'space' AS tokenizer, unnest(CASE WHEN text = '' THEN [''] ELSE string_split(text, ' ') END) AS word FROM t
  UNION ALL
  SELECT 'space_trimmed', unnest(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[])
                                      ELSE string_split(rtrim(text, ' '), ' ') END) FROM t
  UNION ALL
  SELECT 'whitespace', unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) FROM t
  UNION ALL
  SELECT 'punctuation', unnest(regexp_extract_all(text, '[^ ",()*]+')) FROM t)
SELECT tokenizer, word, count(*) AS count FROM w GROUP BY tokenizer, word
