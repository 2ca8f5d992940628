SELECT c.feed_id AS change_feed_id,
       d.feed_id AS debit_feed_id,
       account_id,
       c.sent_at AS changed_at,
       d.sent_at AS debit_sent_at,
       transaction_id,
       amount
FROM account_messages AS c
JOIN trans_messages AS d USING (account_id)
JOIN type_signs USING (transaction_type_code)
WHERE direction = 'DEBIT'
  AND amount > 0
  AND d.sent_at BETWEEN c.sent_at AND c.sent_at + INTERVAL 720 HOUR
