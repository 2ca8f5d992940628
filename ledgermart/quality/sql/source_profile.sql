SELECT table_name,
       column_name,
       count(is_cell) AS row_count,
       count(is_cell) - count(value) AS nulls,
       count(*) FILTER (trimmed = '') AS blanks,
       count(*) FILTER (trimmed NOT IN ('', value)) AS padded,
       count(*) FILTER (trimmed = '?') AS question_marks,
       count(*) FILTER (trimmed IN ('0', '0.0')) AS zeros,
       max(length(value))::INTEGER AS max_length,
       if(column_name IN ('date', 'issued'), count(value) - count(yymmdd_to_date(value)), NULL)
           AS bad_dates
FROM information_schema.columns
LEFT JOIN (SELECT *, trim_text(value) AS trimmed, true AS is_cell FROM raw_cells)
    USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_')
GROUP BY table_name, column_name
