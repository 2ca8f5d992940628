SELECT d.account_id,
       d.transaction_date,
       sum(amount) FILTER (w.transaction_date = d.transaction_date) AS day_amount,
       sum(amount) FILTER (w.transaction_date >= d.transaction_date - 6) AS amount_7d,
       sum(amount) AS amount_30d,
       count(*) AS withdrawals_30d
FROM (SELECT DISTINCT account_id, transaction_date FROM cash_withdrawals) AS d
JOIN cash_withdrawals AS w
    ON w.account_id = d.account_id
   AND w.transaction_date BETWEEN d.transaction_date - 29 AND d.transaction_date
GROUP BY ALL
