SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_trans', 'transaction_type_code', transaction_type_code
    FROM stg_trans WHERE transaction_type_code NOT IN ('PRIJEM', 'VYDAJ', 'VYBER')
    UNION ALL SELECT 'dim_account', 'statement_frequency_name', statement_frequency_name
    FROM dim_account WHERE statement_frequency_name NOT IN ('Monthly', 'Weekly', 'After Transaction')
    UNION ALL SELECT 'dim_transaction_profile', 'direction', direction
    FROM dim_transaction_profile WHERE direction NOT IN ('CREDIT', 'DEBIT')
) AS bad (table_name, column_name, bad_value)
GROUP BY ALL
