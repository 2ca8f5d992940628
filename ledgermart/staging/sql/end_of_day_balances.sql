-- An account's balance on every day from its first posting on.
SELECT days.account_id, full_date, month_start_date, balance
FROM (SELECT * FROM dim_date, (SELECT DISTINCT account_id FROM postings)) AS days
ASOF JOIN day_closings AS c ON days.account_id = c.account_id AND full_date >= c.transaction_date
