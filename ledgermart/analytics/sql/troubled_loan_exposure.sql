WITH RECURSIVE reach (account_id, hops, nearest_source) AS (
    SELECT account_id, 0, account_id
    FROM keyed_loans
    WHERE status_code IN ('B', 'D') AND account_id IS NOT NULL
    UNION
    SELECT neighbour, hops + 1, nearest_source
    FROM reach
    JOIN linked_accounts USING (account_id)
    WHERE hops < 4
)
SELECT *
FROM reach
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY hops, nearest_source) = 1
