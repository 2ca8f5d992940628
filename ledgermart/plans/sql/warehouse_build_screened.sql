-- After loading.
SELECT read_id(trans_id) AS transaction_id,
       19000000 + read_integer(date) AS transaction_date_key,
       surrogate_key(id) AS account_key,
       surrogate_key(district) AS branch_district_key,
       md5(concat_ws('-', clean_code(type), clean_code(operation), clean_code(k_symbol)))
           AS transaction_profile_key,
       nullif(trim_text(bank), '') AS partner_bank_code,
       normalize_numeric_id(account) AS partner_account,
       read_money(amount) AS amount,
       (sign * read_money(amount))::DECIMAL(12, 2) AS signed_amount,
       read_money(balance) AS balance_after
FROM screened_trans
JOIN type_signs ON transaction_type_code = clean_code(type)
JOIN (SELECT id, read_integer(district_id) AS district FROM screened_accounts)
    ON id = read_id(account_id)
WHERE outcome = 'accepted'
