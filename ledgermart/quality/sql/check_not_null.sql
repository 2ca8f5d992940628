SELECT 'transaction_id' AS column_name, * FROM fact_transaction WHERE transaction_id IS NULL
UNION ALL SELECT 'transaction_date_key', * FROM fact_transaction WHERE transaction_date_key IS NULL
UNION ALL SELECT 'account_key', * FROM fact_transaction WHERE account_key IS NULL
UNION ALL SELECT 'branch_district_key', * FROM fact_transaction WHERE branch_district_key IS NULL
UNION ALL SELECT 'transaction_profile_key', * FROM fact_transaction
WHERE transaction_profile_key IS NULL
UNION ALL SELECT 'signed_amount', * FROM fact_transaction WHERE signed_amount IS NULL
