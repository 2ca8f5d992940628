SELECT expected AS source_rows, actual AS fact_rows
FROM verify_warehouse
WHERE check_name = 'fact_rows' AND status = 'FAIL'
