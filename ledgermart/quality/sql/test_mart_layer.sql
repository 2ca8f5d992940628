WITH key_columns (table_name, column_name, key_values) AS (
    SELECT 'dim_date', 'date_key', list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_date', 'full_date', list(full_date::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_district', 'district_key', list(district_key) FROM dim_district
    UNION ALL SELECT 'dim_district', 'district_id', list(district_id::VARCHAR) FROM dim_district
    UNION ALL SELECT 'dim_account', 'account_key', list(account_key) FROM dim_account
    UNION ALL SELECT 'dim_account', 'account_id', list(account_id::VARCHAR) FROM dim_account
    UNION ALL SELECT 'dim_transaction_profile', 'transaction_profile_key',
                     list(transaction_profile_key) FROM dim_transaction_profile
    UNION ALL SELECT 'fact_transaction', 'transaction_id', list(transaction_id::VARCHAR)
    FROM fact_transaction
), key_counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT column_name, unnest(key_values) AS value FROM key_columns)
    GROUP BY ALL
), fact_nulls AS (
    SELECT count(*) - count(COLUMNS('_key$|signed_amount')) FROM fact_transaction
), fact_orphans AS (
    SELECT count(*) FILTER (transaction_date_key NOT IN (SELECT date_key FROM dim_date))
               AS transaction_date_key,
           count(f.account_key) FILTER (f.account_key NOT IN (SELECT account_key FROM dim_account))
               AS account_key,
           count(f.branch_district_key)
               FILTER (f.branch_district_key NOT IN (SELECT district_key FROM dim_district))
               AS branch_district_key,
           count(*) FILTER (f.transaction_profile_key NOT IN (
               SELECT transaction_profile_key FROM dim_transaction_profile
           )) AS transaction_profile_key
    FROM fact_transaction AS f
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT table_name, column_name, 'unique', count(value) FILTER (n > 1)
    FROM key_columns LEFT JOIN key_counts USING (column_name) GROUP BY 1, 2
    UNION ALL SELECT table_name, column_name, 'not_null', coalesce(max(n) FILTER (value IS NULL), 0)
    FROM key_columns LEFT JOIN key_counts USING (column_name) GROUP BY 1, 2
    UNION ALL SELECT 'dim_account', 'statement_frequency_name', 'accepted_values', count(*)
    FROM check_accepted_values WHERE table_name = 'dim_account'
    UNION ALL SELECT 'dim_transaction_profile', 'direction', 'accepted_values', count(*)
    FROM check_accepted_values WHERE table_name = 'dim_transaction_profile'
    UNION ALL SELECT 'fact_transaction', name, 'not_null', n
    FROM fact_nulls UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_transaction', name, 'relationships', n
    FROM fact_orphans UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_transaction', '*', 'row_count_match', count(*) FROM check_row_count_match
) AS tests (table_name, column_name, test_name, failures)
