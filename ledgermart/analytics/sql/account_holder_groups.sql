WITH RECURSIVE links AS (
    SELECT DISTINCT account_id, client_id
    FROM keyed_rights
    WHERE account_id IS NOT NULL AND client_id IS NOT NULL
), reach (account_id, origin) AS (
    SELECT account_id, account_id FROM links
    UNION
    SELECT b.account_id, origin
    FROM reach
    JOIN links AS a ON a.account_id = reach.account_id
    JOIN links AS b ON b.client_id = a.client_id AND b.account_id > origin
), members AS (
    SELECT account_id, min(origin) AS group_id FROM reach GROUP BY 1
)
SELECT *
FROM members
JOIN (
    SELECT group_id,
           count(DISTINCT account_id) AS group_accounts,
           count(DISTINCT client_id) AS group_clients
    FROM members
    JOIN links USING (account_id)
    GROUP BY 1
) USING (group_id)
