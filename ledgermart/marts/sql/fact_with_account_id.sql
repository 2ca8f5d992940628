-- Looks up every key in its dimension, row by row.
SELECT account_id,
       transaction_id,
       date_key AS transaction_date_key,
       account_key,
       district_key AS branch_district_key,
       transaction_profile_key,
       partner_bank_code,
       partner_account,
       amount,
       (sign * amount)::DECIMAL(12, 2) AS signed_amount,
       balance_after
FROM stg_trans
JOIN dim_transaction_profile USING (transaction_type_code, operation_code, k_symbol_code)
LEFT JOIN type_signs USING (transaction_type_code)
LEFT JOIN dim_date ON full_date = transaction_date
LEFT JOIN dim_account USING (account_id)
LEFT JOIN stg_account USING (account_id)
LEFT JOIN dim_district ON district_id = branch_district_id
