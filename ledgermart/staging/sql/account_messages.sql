SELECT feed_id,
       sent_at,
       read_id(account_id) AS account_id,
       read_integer(district_id) AS branch_district_id,
       yymmdd_to_date(date) AS account_open_date,
       trim_text(frequency) AS statement_frequency_code
FROM account_feed
