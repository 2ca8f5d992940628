SELECT DISTINCT *
FROM stg_account
WHERE account_id IN (
    SELECT read_id(account_id) FROM (SELECT DISTINCT * FROM raw_account) GROUP BY 1 HAVING count(*) = 1
)
