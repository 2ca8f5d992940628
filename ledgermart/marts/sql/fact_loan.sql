SELECT loan_id,
       date_key AS loan_date_key,
       account_key,
       branch_district_key,
       amount,
       duration_months,
       monthly_payment,
       status_code,
       CASE WHEN status_code IN ('B', 'D') THEN true WHEN status_code IN ('A', 'C') THEN false END
           AS is_troubled,
       (SELECT arg_max(balance, transaction_date)
        FROM day_closings AS c
        WHERE c.account_id = l.account_id AND transaction_date < loan_date) AS balance_at_grant
FROM keyed_loans AS l
LEFT JOIN unique_account_keys USING (account_id)
LEFT JOIN dim_date ON full_date = loan_date
