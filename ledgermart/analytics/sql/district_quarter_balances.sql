SELECT branch_district_id AS district_id,
       year(month_start_date)::INTEGER AS year,
       quarter(month_start_date)::INTEGER AS quarter,
       count(*) FILTER (is_last) AS accounts,
       count(*) FILTER (is_last AND s.closing_balance < 0) AS overdrawn_accounts,
       sum(s.closing_balance) FILTER (is_last) AS closing_balance,
       (round(sum(s.closing_balance * 100)::DOUBLE / 3)::BIGINT * 0.01)::DECIMAL(38, 2)
           AS average_balance,
       sum(credits - debits) AS net_flow
FROM (SELECT *, month(month_start_date) % 3 = 0 AS is_last FROM monthly_balance_snapshot) AS s
LEFT JOIN keyed_accounts USING (account_id)
GROUP BY ALL
