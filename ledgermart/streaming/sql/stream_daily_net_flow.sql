SELECT transaction_date, count(*) AS transactions, coalesce(sum(sign * amount), 0) AS net_flow
FROM latest_trans_messages
LEFT JOIN type_signs USING (transaction_type_code)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
