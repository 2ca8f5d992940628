SELECT account_id,
       transaction_date AS last_used,
       lead(transaction_date) OVER w AS next_used,
       (coalesce(next_used, DATE '1998-12-31') - transaction_date)::INTEGER AS idle_days,
       balance
FROM day_closings
SEMI JOIN (SELECT * FROM postings WHERE k_symbol_code NOT IN ('UROK', 'SANKC. UROK', 'SLUZBY'))
    USING (account_id, transaction_date)
WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date)
QUALIFY idle_days > 180
