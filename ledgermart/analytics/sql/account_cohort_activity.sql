WITH grid AS (
    SELECT account_id, date_trunc('quarter', account_open_date)::DATE AS cohort_start, quarter_start
    FROM keyed_accounts,
         (SELECT DISTINCT date_trunc('quarter', full_date) AS quarter_start FROM dim_date)
    WHERE year(account_open_date) BETWEEN 1993 AND 1998 AND quarter_start >= cohort_start
)
SELECT cohort_start,
       date_diff('quarter', cohort_start, quarter_start)::INTEGER AS quarters_since,
       count(DISTINCT grid.account_id) AS cohort_accounts,
       count(DISTINCT p.account_id) FILTER (k_symbol_code NOT IN ('UROK', 'SANKC. UROK', 'SLUZBY'))
           AS active_accounts,
       coalesce(sum(signed_amount), 0) AS net_flow
FROM grid
LEFT JOIN postings AS p
    ON p.account_id = grid.account_id AND date_trunc('quarter', transaction_date) = quarter_start
GROUP BY ALL
