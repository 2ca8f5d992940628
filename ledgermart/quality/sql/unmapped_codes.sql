SELECT code_list, code, count(*) AS row_count, count(DISTINCT account_id) AS accounts
FROM (
    SELECT 'type', transaction_type_code, account_id FROM stg_trans
    UNION ALL SELECT 'operation', operation_code, account_id FROM stg_trans
    UNION ALL SELECT 'k_symbol', k_symbol_code, account_id FROM stg_trans
    UNION ALL SELECT 'frequency', statement_frequency_code, account_id FROM stg_account
) AS used (code_list, code, account_id)
ANTI JOIN code_lookup USING (code_list, code)
WHERE code IS NOT NULL
GROUP BY ALL
