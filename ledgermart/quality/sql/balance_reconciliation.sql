SELECT *, signed_total - final_balance AS residual
FROM (
    SELECT account_key,
           count(*) AS transactions,
           coalesce(sum(signed_amount), 0) AS signed_total,
           last(balance_after ORDER BY transaction_date_key, transaction_id, balance_after)
               FILTER (transaction_date_key IS NOT NULL
                       AND transaction_id IS NOT NULL
                       AND balance_after IS NOT NULL) AS final_balance
    FROM fact_transaction
    WHERE account_key IS NOT NULL
    GROUP BY account_key
)
