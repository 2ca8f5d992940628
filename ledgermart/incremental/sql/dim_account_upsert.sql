WITH merged AS (
    SELECT * EXCLUDE (feed_id, sent_at) FROM latest_account_messages
    UNION ALL SELECT * FROM keyed_accounts ANTI JOIN latest_account_messages USING (account_id)
)
SELECT md5(m.account_id::VARCHAR) AS account_key,
       m.account_id,
       m.account_open_date,
       year(m.account_open_date)::INTEGER AS account_open_year,
       m.statement_frequency_code,
       coalesce(name, 'Unknown') AS statement_frequency_name,
       CASE WHEN k.account_id IS NULL THEN 'inserted'
            WHEN m.account_open_date IS DISTINCT FROM k.account_open_date
              OR m.statement_frequency_code IS DISTINCT FROM k.statement_frequency_code THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged AS m
LEFT JOIN frequency_names USING (statement_frequency_code)
LEFT JOIN keyed_accounts AS k ON k.account_id = m.account_id
