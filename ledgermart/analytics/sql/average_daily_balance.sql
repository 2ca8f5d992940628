SELECT account_id,
       month_start_date,
       count(*)::INTEGER AS day_count,
       (round(sum(balance * 100)::DOUBLE / count(*))::BIGINT * 0.01)::DECIMAL(12, 2) AS average_balance,
       min(balance) AS lowest_balance,
       max(balance) AS highest_balance,
       (count(*) FILTER (balance < 0))::INTEGER AS overdrawn_days
FROM end_of_day_balances
GROUP BY ALL
