SELECT account_id,
       month_start_date,
       coalesce(transactions, 0) AS transactions,
       coalesce(credits, 0) AS credits,
       coalesce(debits, 0) AS debits,
       lag(balance, 1, 0) OVER (PARTITION BY account_id ORDER BY full_date) AS opening_balance,
       balance AS closing_balance
FROM end_of_day_balances
LEFT JOIN (
    SELECT account_id,
           month_start(transaction_date) AS month_start_date,
           count(*) AS transactions,
           sum(amount) FILTER (direction = 'CREDIT') AS credits,
           sum(amount) FILTER (direction = 'DEBIT') AS debits
    FROM postings
    GROUP BY ALL
) USING (account_id, month_start_date)
WHERE full_date = last_day(full_date)
