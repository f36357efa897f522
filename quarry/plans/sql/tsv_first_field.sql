-- First tab-separated field of each line (text minus one trailing CR); empty field is null.
SELECT file, line_no, nullif(split_part(regexp_replace(line, '\r$', ''), chr(9), 1), '') AS field
FROM corpus_lines
