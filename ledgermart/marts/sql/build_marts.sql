SELECT 'fact_transaction' AS table_name,
       count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_keys,
       sum(signed_amount) AS net_flow
FROM fact_transaction
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_key), NULL FROM dim_date
UNION ALL SELECT 'dim_account', count(*), count(DISTINCT account_key), NULL FROM dim_account
UNION ALL SELECT 'dim_district', count(*), count(DISTINCT district_key), NULL FROM dim_district
UNION ALL SELECT 'dim_transaction_profile', count(*), count(DISTINCT transaction_profile_key), NULL
FROM dim_transaction_profile
