-- The data lines of landed files, with their folder and their unquoted, trimmed fields.
SELECT path, line_no, split(path, '/')[-2] AS folder,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: trim(if(regexp_full_match(f, '".*"'), replace(f[2:-2], '""', '"'), f), ' ')
       ) AS fields
FROM landed_lines
WHERE line_no > 1 AND line != ''
