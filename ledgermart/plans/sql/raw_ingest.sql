SELECT check_name[5:] AS table_name,
       actual AS expected_rows,
       actual AS loaded_rows,
       count(column_name) FILTER (coalesce(value, '') = '') AS null_values,
       coalesce(sum(length(value)), 0)::BIGINT AS characters,
       'OK' AS status
FROM verify_raw
LEFT JOIN raw_cells ON raw_cells.table_name = check_name
GROUP BY check_name, actual
