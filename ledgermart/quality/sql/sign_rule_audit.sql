WITH steps AS (
    SELECT transaction_type_code,
           amount,
           balance_after - lag(balance_after, 1, 0) OVER (
               PARTITION BY account_id
               ORDER BY transaction_date, transaction_id, balance_after, amount, transaction_type_code
           ) AS step
    FROM stg_trans
    WHERE COLUMNS(['transaction_id', 'account_id', 'transaction_date', 'amount', 'balance_after'])
          IS NOT NULL
), moves AS (
    SELECT transaction_type_code,
           count(*) AS row_count,
           count(*) FILTER (amount <> 0 AND step = amount) AS rises,
           count(*) FILTER (amount <> 0 AND step = -amount) AS falls
    FROM steps
    GROUP BY ALL
)
SELECT moves.*,
       CASE WHEN rises > falls THEN 'CREDIT' WHEN falls > rises THEN 'DEBIT' ELSE 'UNKNOWN' END
           AS observed_direction,
       coalesce(direction, 'UNKNOWN') AS listed_direction
FROM moves
LEFT JOIN code_lookup ON code_list = 'type' AND code = transaction_type_code
