SELECT * EXCLUDE (account_id) FROM fact_with_account_id
