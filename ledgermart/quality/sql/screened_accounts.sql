SELECT *,
       read_id(account_id) AS id,
       CASE WHEN account_id IS NOT NULL AND read_id(account_id) IS NULL
              OR district_id IS NOT NULL AND read_integer(district_id) IS NULL
              OR date IS NOT NULL AND yymmdd_to_date(date) IS NULL THEN 'unreadable'
            WHEN account_id IS NULL OR date IS NULL THEN 'missing'
            WHEN count(*) OVER (PARTITION BY read_id(account_id)) > 1 THEN 'conflict'
            WHEN NOT EXISTS (SELECT 1
                             FROM frequency_names
                             WHERE statement_frequency_code = trim_text(frequency)
                               AND name IN ('Monthly', 'Weekly', 'After Transaction'))
                THEN 'unknown_code'
            WHEN NOT EXISTS (SELECT 1
                             FROM screened_districts AS d
                             WHERE d.id = read_integer(district_id) AND d.outcome = 'accepted')
                THEN 'orphan'
            ELSE 'accepted' END AS outcome
FROM (SELECT *, count(*) - 1 AS copies FROM raw_account GROUP BY ALL)
