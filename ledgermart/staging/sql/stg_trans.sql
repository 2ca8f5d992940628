SELECT read_id(trans_id) AS transaction_id,
       read_id(account_id) AS account_id,
       yymmdd_to_date(date) AS transaction_date,
       clean_code(type) AS transaction_type_code,
       clean_code(operation) AS operation_code,
       clean_code(k_symbol) AS k_symbol_code,
       read_money(amount) AS amount,
       read_money(balance) AS balance_after,
       nullif(trim_text(bank), '') AS partner_bank_code,
       normalize_numeric_id(account) AS partner_account
FROM raw_trans
