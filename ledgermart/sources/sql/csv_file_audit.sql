SELECT file_id,
       count(*) FILTER (is_loaded) AS loaded_rows,
       count(*) FILTER (is_rejected) AS rejected_lines,
       count(*) FILTER (line_no > 1 AND line = '') AS empty_lines,
       min(line_no) FILTER (is_rejected) AS first_rejected_line,
       CASE WHEN file_id NOT IN (SELECT file_id FROM good_file_headers) THEN 'BAD_HEADER'
            WHEN bool_or(is_rejected) THEN 'MALFORMED'
            ELSE 'OK' END AS status
FROM (
    SELECT l.*,
           s.file_id IS NOT NULL AS is_loaded,
           s.file_id IS NULL AND l.line_no > 1 AND line <> '' AS is_rejected
    FROM trans_file_line AS l
    LEFT JOIN csv_scan_text AS s ON s.file_id = l.file_id AND s.line_no = l.line_no
)
GROUP BY file_id
