SELECT order_id,
       count(DISTINCT transaction_id) AS executions,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       (date_diff('month', first_date, last_date) + 1
        - count(DISTINCT month_start(transaction_date)))::INTEGER AS missed_months,
       CASE WHEN executions = 0 THEN 'never'
            WHEN last_date >= DATE '1998-11-01' THEN 'active'
            ELSE 'lapsed' END AS status
FROM keyed_orders
LEFT JOIN (SELECT * FROM postings WHERE direction = 'DEBIT')
    USING (account_id, partner_bank_code, partner_account, amount)
GROUP BY order_id
