-- The ten fields of every well-formed line.
SELECT file_id,
       line_no,
       [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] AS fields
FROM trans_file_line
WHERE regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);){10}')
