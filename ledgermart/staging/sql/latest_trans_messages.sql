SELECT *
FROM trans_messages
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, feed_id DESC) = 1
