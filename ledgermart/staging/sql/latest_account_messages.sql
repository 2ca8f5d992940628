SELECT *
FROM account_messages
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY sent_at DESC, feed_id DESC) = 1
