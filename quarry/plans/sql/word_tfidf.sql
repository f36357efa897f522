-- Weight of each word in each file against the number of files that hold it.
WITH tokens AS (
  SELECT file, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines),
counts AS (SELECT file, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY file, word),
files AS (SELECT word, count(*) AS file_count FROM counts GROUP BY word)
SELECT file, word, count, file_count,
  count * ln(((SELECT count(DISTINCT file) FROM corpus_lines) + 1) / (file_count + 1)) AS weight
FROM counts JOIN files USING (word)
