SELECT transaction_id,
       date_key AS transaction_date_key,
       account_key,
       branch_district_key,
       md5(concat_ws('-', transaction_type_code, operation_code, k_symbol_code))
           AS transaction_profile_key,
       partner_bank_code,
       partner_account,
       amount,
       (sign * amount)::DECIMAL(12, 2) AS signed_amount,
       balance_after,
       feed_id AS last_feed_id
FROM merged_trans
LEFT JOIN type_signs USING (transaction_type_code)
LEFT JOIN unique_account_keys USING (account_id)
LEFT JOIN dim_date ON full_date = transaction_date
