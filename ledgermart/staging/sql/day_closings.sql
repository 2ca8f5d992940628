-- The balance after the last posting of each account and day.
SELECT account_id, transaction_date, balance_after AS balance
FROM postings
QUALIFY row_number() OVER (
    PARTITION BY account_id, transaction_date ORDER BY transaction_id DESC, balance_after DESC
) = 1
