SELECT *,
       CASE WHEN trans_id IS NOT NULL AND read_id(trans_id) IS NULL
              OR account_id IS NOT NULL AND read_id(account_id) IS NULL
              OR date IS NOT NULL AND yymmdd_to_date(date) IS NULL
              OR amount IS NOT NULL AND read_money(amount) IS NULL
              OR balance IS NOT NULL AND read_money(balance) IS NULL THEN 'unreadable'
            WHEN trans_id IS NULL OR date IS NULL OR amount IS NULL THEN 'missing'
            WHEN count(*) OVER (PARTITION BY read_id(trans_id)) > 1 THEN 'conflict'
            WHEN clean_code(type) NOT IN ('PRIJEM', 'VYDAJ', 'VYBER')
              OR clean_code(type) NOT IN (SELECT transaction_type_code FROM type_signs)
                THEN 'unknown_code'
            WHEN year(yymmdd_to_date(date)) NOT BETWEEN 1993 AND 1998 THEN 'out_of_calendar'
            WHEN read_id(account_id) IN (SELECT id FROM screened_accounts AS a
                                         WHERE a.outcome = 'accepted') THEN 'accepted'
            ELSE 'orphan' END AS outcome
FROM (SELECT *, count(*) - 1 AS copies FROM raw_trans GROUP BY ALL)
