WITH RECURSIVE reach (account_id, origin) AS (
    SELECT DISTINCT account_id, account_id FROM postings
    UNION
    SELECT neighbour, origin FROM reach JOIN linked_accounts USING (account_id) WHERE neighbour > origin
)
SELECT account_id,
       min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_accounts
FROM reach
GROUP BY account_id
