SELECT * EXCLUDE (sent_at) FROM latest_trans_messages
UNION ALL
SELECT NULL, * FROM keyed_trans ANTI JOIN latest_trans_messages USING (transaction_id)
