WITH episodes AS (
    SELECT account_id,
           min(full_date) AS start_date,
           max(full_date) AS end_date,
           count(*)::INTEGER AS day_count,
           min(balance) AS lowest_balance,
           max(full_date) = DATE '1998-12-31' AS is_open
    FROM (
        SELECT *,
               full_date - (row_number() OVER (PARTITION BY account_id ORDER BY full_date))::INTEGER
                   AS run
        FROM end_of_day_balances
        WHERE balance < 0
    )
    GROUP BY account_id, run
)
SELECT *,
       (SELECT coalesce(sum(amount), 0)
        FROM postings AS p
        WHERE p.account_id = e.account_id
          AND transaction_date BETWEEN start_date AND end_date
          AND k_symbol_code = 'SANKC. UROK') AS penalty_interest
FROM episodes AS e
