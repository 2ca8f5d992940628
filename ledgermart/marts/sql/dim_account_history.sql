WITH states AS (
    SELECT account_id, branch_district_id, statement_frequency_code, NULL AS valid_from
    FROM keyed_accounts
    UNION ALL
    SELECT account_id, branch_district_id, statement_frequency_code, sent_at
    FROM account_messages
    WHERE account_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY account_id, sent_at)
), openings AS (
    SELECT *
    FROM states
    WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR branch_district_id IS DISTINCT FROM lag(branch_district_id) OVER w
         OR statement_frequency_code IS DISTINCT FROM lag(statement_frequency_code) OVER w
)
SELECT account_id,
       (row_number() OVER w)::INTEGER AS version_no,
       branch_district_id,
       statement_frequency_code,
       valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
