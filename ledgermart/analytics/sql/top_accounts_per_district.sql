SELECT district_id,
       year,
       (row_number() OVER (w ORDER BY turnover DESC, account_id))::INTEGER AS rank_no,
       account_id,
       transactions,
       turnover,
       turnover::DOUBLE / nullif(sum(turnover) OVER w, 0)::DOUBLE AS turnover_share
FROM (
    SELECT branch_district_id AS district_id,
           year(transaction_date)::INTEGER AS year,
           account_id,
           count(*) AS transactions,
           sum(abs(amount)) AS turnover
    FROM postings
    JOIN keyed_accounts USING (account_id)
    WHERE branch_district_id IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY district_id, year)
QUALIFY rank_no <= 10
