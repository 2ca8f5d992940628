SELECT * EXCLUDE (running_total), balance_after - expected_balance AS gap, running_total
FROM (
    SELECT account_id,
           transaction_id,
           transaction_date,
           signed_amount,
           balance_after,
           (lag(balance_after, 1, 0) OVER w + signed_amount)::DECIMAL(38, 2) AS expected_balance,
           sum(signed_amount) OVER w AS running_total
    FROM postings
    WINDOW w AS (PARTITION BY account_id
                 ORDER BY transaction_date, transaction_id, balance_after, signed_amount
                 ROWS UNBOUNDED PRECEDING)
)
WHERE balance_after <> expected_balance
