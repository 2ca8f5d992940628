WITH refreshed_accounts AS (
    SELECT * EXCLUDE (feed_id, sent_at) FROM latest_account_messages
    UNION ALL SELECT * FROM keyed_accounts ANTI JOIN latest_account_messages USING (account_id)
), described_accounts AS (
    SELECT account_id,
           surrogate_key(account_id) AS account_key,
           district_key AS branch_district_key,
           coalesce(name, 'Unknown') AS statement_frequency_name
    FROM refreshed_accounts
    LEFT JOIN keyed_districts ON district_id = branch_district_id
    LEFT JOIN frequency_names USING (statement_frequency_code)
)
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
       statement_frequency_name,
       coalesce(listed.direction, 'UNKNOWN') AS direction
FROM merged_trans
LEFT JOIN type_signs USING (transaction_type_code)
LEFT JOIN code_lookup AS listed ON code_list = 'type' AND code = transaction_type_code
LEFT JOIN described_accounts USING (account_id)
LEFT JOIN dim_date ON full_date = transaction_date
