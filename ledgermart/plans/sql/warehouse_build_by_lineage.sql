WITH faults AS (
    SELECT table_name AS node, failures FROM test_raw_layer
    UNION ALL SELECT table_name, failures FROM test_staging_layer
    UNION ALL SELECT table_name, failures FROM test_mart_layer
    UNION ALL SELECT replace(table_name, 'raw_', 'stg_'), 1 FROM strict_cast_failures
), sizes AS (
    SELECT table_name AS node, row_count FROM build_marts
    UNION ALL SELECT check_name, actual FROM verify_raw
    UNION ALL SELECT replace(check_name, 'raw_', 'stg_'), actual FROM verify_raw
), ancestry (node, ancestors) AS (
    VALUES ('stg_trans', 'raw_trans'),
           ('stg_account', 'raw_account'),
           ('stg_district', 'raw_district'),
           ('dim_account', '(raw|stg)_account'),
           ('dim_district', '(raw|stg)_district'),
           ('dim_transaction_profile', '(raw|stg)_trans'),
           ('fact_transaction', '(raw|stg|dim)_.*')
), held_back AS (
    SELECT DISTINCT ancestry.node, true AS is_skipped
    FROM ancestry
    JOIN faults ON regexp_full_match(faults.node, ancestors) AND failures > 0
)
SELECT node,
       CASE WHEN is_skipped THEN 'skipped' WHEN found > 0 THEN 'failed' ELSE 'success' END AS status,
       if(is_skipped, NULL, found) AS failures,
       if(is_skipped, NULL, row_count) AS row_count
FROM (SELECT node, sum(failures)::BIGINT AS found FROM faults GROUP BY node)
JOIN sizes USING (node)
LEFT JOIN held_back USING (node)
