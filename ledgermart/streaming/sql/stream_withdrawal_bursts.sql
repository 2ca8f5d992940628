WITH gaps AS (
    SELECT *,
           epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY account_id ORDER BY sent_at)
               AS gap
    FROM trans_messages
    WHERE account_id IS NOT NULL
      AND transaction_id IS NOT NULL
      AND operation_code IN ('VYBER', 'VYBER KARTOU')
      AND k_symbol_code = 'N/A'
), sessions AS (
    SELECT *,
           count(*) FILTER (gap > 86400e6) OVER (PARTITION BY account_id ORDER BY sent_at) AS session_no
    FROM gaps
)
SELECT account_id,
       min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at,
       count(DISTINCT transaction_id) AS withdrawals,
       max(amount) AS largest_amount
FROM sessions
GROUP BY account_id, session_no
HAVING withdrawals >= 3
