SELECT DISTINCT * EXCLUDE (feed_id, sent_at) FROM trans_messages WHERE transaction_id IS NOT NULL
