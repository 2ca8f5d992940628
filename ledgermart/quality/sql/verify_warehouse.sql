SELECT *, if(actual = expected, 'PASS', 'FAIL') AS status, NULL AS net_flow
FROM (
    SELECT 'date_rows', 2191, count(*) FROM dim_date
    UNION ALL SELECT 'account_rows', (SELECT count(*) FROM stg_account), count(*) FROM dim_account
    UNION ALL SELECT 'district_rows', (SELECT count(*) FROM stg_district), count(*) FROM dim_district
    UNION ALL SELECT 'profile_rows', 15, count(*) FROM dim_transaction_profile
    UNION ALL SELECT 'unknown_directions', 0, count(*) FILTER (direction NOT IN ('CREDIT', 'DEBIT'))
    FROM dim_transaction_profile
    UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM raw_trans), count(*) FROM fact_transaction
    UNION ALL SELECT 'missing_keys', 0, count(*) - count(
        transaction_date_key || account_key || branch_district_key || transaction_profile_key
    ) FROM fact_transaction
) AS checks (check_name, expected, actual)
UNION ALL
SELECT 'net_flow', NULL, NULL, 'INFO', sum(signed_amount) FROM fact_transaction
