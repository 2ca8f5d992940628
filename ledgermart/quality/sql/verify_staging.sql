SELECT *, if(actual = expected, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'trans_rows', (SELECT count(*) FROM raw_trans), count(*) FROM stg_trans
    UNION ALL SELECT 'account_rows', (SELECT count(*) FROM raw_account), count(*) FROM stg_account
    UNION ALL SELECT 'district_rows', (SELECT count(*) FROM raw_district), count(*) FROM stg_district
    UNION ALL SELECT 'null_dates', 0, count(*) - count(transaction_date) FROM stg_trans
    UNION ALL SELECT 'blank_codes', 0, count(*) FROM stg_trans
    WHERE '' IN (trim_text(transaction_type_code), trim_text(operation_code), trim_text(k_symbol_code))
    UNION ALL SELECT 'unknown_1995_statistics', 1,
                     count(*) - count(unemployment_rate_1995 + crimes_1995) FROM stg_district
) AS checks (check_name, expected, actual)
