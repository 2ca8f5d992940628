SELECT account_id,
       count(*) OVER w AS messages,
       min(balance_after) OVER w AS lowest_balance,
       transaction_date AS last_date,
       transaction_id AS last_transaction_id,
       balance_after AS balance
FROM trans_messages
WHERE year(transaction_date) BETWEEN 1993 AND 1998
  AND COLUMNS(['transaction_id', 'account_id', 'balance_after']) IS NOT NULL
WINDOW w AS (PARTITION BY account_id)
QUALIFY row_number() OVER (
    w ORDER BY transaction_date DESC, transaction_id DESC, sent_at DESC, feed_id DESC
) = 1
