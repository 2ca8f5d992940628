SELECT surrogate_key(account_id) AS account_key,
       account_id,
       account_open_date,
       year(account_open_date)::INTEGER AS account_open_year,
       statement_frequency_code,
       coalesce(name, 'Unknown') AS statement_frequency_name
FROM stg_account
LEFT JOIN frequency_names USING (statement_frequency_code)
