-- After loading.
WITH steps (step_no, step, found, published) AS (
    SELECT 1, 'load_raw_data', 0, sum(actual) FROM verify_raw
    UNION ALL SELECT 2, 'test_raw_data', sum(failures), NULL FROM test_raw_layer
    UNION ALL SELECT 3, 'load_reference_seeds', 0, count(*) FROM code_lookup
    UNION ALL SELECT 4, 'build_staging', (SELECT count(*) FROM strict_cast_failures), sum(actual)
    FROM verify_staging WHERE check_name LIKE '%rows'
    UNION ALL SELECT 5, 'test_staging', sum(failures), NULL FROM test_staging_layer
    UNION ALL SELECT 6, 'build_warehouse', 0, sum(row_count) FROM build_marts
    UNION ALL SELECT 7, 'test_warehouse', sum(failures), NULL FROM test_mart_layer
)
SELECT step_no,
       step,
       CASE WHEN step_no > stopped_at THEN 'skipped' WHEN found > 0 THEN 'failed' ELSE 'success' END
           AS status,
       if(status = 'skipped', NULL, found)::BIGINT AS failures,
       if(status = 'success', published, NULL)::BIGINT AS row_count
FROM steps, (SELECT min(step_no) AS stopped_at FROM steps WHERE found > 0)
