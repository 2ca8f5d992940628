SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start,
       count(*) AS messages,
       count(*) FILTER (transaction_id IS NULL OR transaction_date IS NULL OR amount IS NULL)
           AS null_values,
       count(*) FILTER (transaction_type_code NOT IN ('PRIJEM', 'VYDAJ', 'VYBER')) AS unknown_types,
       count(*) - count(listed_id) AS unknown_accounts,
       count(*) FILTER (transaction_date + 7 < make_timestamp(epoch_us(sent_at))::DATE) AS back_dated,
       if(null_values + unknown_types + unknown_accounts = 0, 'PASS', 'FAIL') AS status
FROM trans_messages
LEFT JOIN (SELECT DISTINCT account_id AS listed_id FROM stg_account) ON listed_id = account_id
GROUP BY 1
