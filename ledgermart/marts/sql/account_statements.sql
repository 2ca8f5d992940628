WITH lines AS (
    SELECT postings.*,
           CASE name WHEN 'Weekly' THEN 'week' WHEN 'After Transaction' THEN 'day' ELSE 'month' END
               AS unit,
           date_trunc(unit, transaction_date)::DATE AS period_start
    FROM postings
    JOIN keyed_accounts USING (account_id)
    LEFT JOIN frequency_names USING (statement_frequency_code)
), periods AS (
    SELECT account_id,
           period_start,
           (period_start + ('1 ' || unit)::INTERVAL)::DATE - 1 AS period_end,
           count(*) AS line_count,
           coalesce(sum(amount) FILTER (direction = 'CREDIT'), 0) AS credits,
           coalesce(sum(amount) FILTER (direction = 'DEBIT'), 0) AS debits,
           last(balance_after ORDER BY transaction_date, transaction_id, balance_after) AS closing
    FROM lines
    GROUP BY account_id, period_start, unit
)
SELECT account_id,
       (row_number() OVER w)::INTEGER AS statement_no,
       * EXCLUDE (account_id, closing),
       lag(closing, 1, 0) OVER w AS opening_balance,
       closing AS closing_balance
FROM periods
WINDOW w AS (PARTITION BY account_id ORDER BY period_start)
