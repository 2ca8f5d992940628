SELECT DISTINCT *
FROM stg_trans
WHERE transaction_id IN (
    SELECT read_id(trans_id) FROM (SELECT DISTINCT * FROM raw_trans) GROUP BY 1 HAVING count(*) = 1
)
