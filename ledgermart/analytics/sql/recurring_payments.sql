WITH in_runs AS (
    SELECT *,
           year(transaction_date) * 12 + month(transaction_date) - dense_rank() OVER (
               PARTITION BY account_id, partner_bank_code, partner_account, direction
               ORDER BY month_start(transaction_date)
           ) AS run
    FROM transfers
), counted AS (
    SELECT *,
           count(*) OVER (
               PARTITION BY account_id, partner_bank_code, partner_account, direction, run, amount
           ) AS times
    FROM in_runs
)
SELECT account_id,
       partner_bank_code,
       partner_account,
       direction,
       min(month_start(transaction_date)) AS first_month,
       max(month_start(transaction_date)) AS last_month,
       count(DISTINCT month_start(transaction_date))::INTEGER AS month_count,
       count(*) AS transactions,
       sum(amount) AS total_amount,
       first(amount ORDER BY times DESC, amount) AS usual_amount
FROM counted
GROUP BY account_id, partner_bank_code, partner_account, direction, run
HAVING month_count >= 6
