SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'stg_account', 'account_id', 'unique', count(account_id)
    FROM (SELECT account_id FROM stg_account GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_district', 'district_id', 'unique', count(district_id)
    FROM (SELECT district_id FROM stg_district GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_trans', 'transaction_id', 'unique', count(transaction_id)
    FROM (SELECT transaction_id FROM stg_trans GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_district', 'district_id', 'not_null', count(*) - count(district_id)
    FROM stg_district
    UNION ALL SELECT 'stg_account', name, 'not_null', nulls
    FROM (SELECT count(*) - count(COLUMNS(['account_id', 'account_open_date'])) FROM stg_account)
        UNPIVOT (nulls FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_trans', name, 'not_null', nulls
    FROM (SELECT count(*) - count(COLUMNS(['transaction_id', 'transaction_date', 'amount']))
          FROM stg_trans)
        UNPIVOT (nulls FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_trans', 'transaction_type_code', 'accepted_values',
                     count(DISTINCT transaction_type_code)
    FROM stg_trans WHERE transaction_type_code NOT IN ('PRIJEM', 'VYDAJ', 'VYBER')
    UNION ALL SELECT 'stg_district', '*', 'nulls_only_for', count(*) FROM check_nulls_only_for
) AS tests (table_name, column_name, test_name, failures)
