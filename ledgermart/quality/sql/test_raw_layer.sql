WITH ids AS (
    SELECT 'raw_trans' AS table_name, trans_id AS value FROM raw_trans
    UNION ALL SELECT 'raw_account', account_id FROM raw_account
    UNION ALL SELECT 'raw_district', a1 FROM raw_district
), counted AS (
    SELECT table_name,
           column_name,
           count(value) FILTER (n > 1) AS "unique",
           coalesce(max(n) FILTER (value IS NULL), 0) AS not_null
    FROM (VALUES ('raw_trans', 'trans_id'), ('raw_account', 'account_id'), ('raw_district', 'a1'))
        AS tested (table_name, column_name)
    LEFT JOIN (SELECT *, count(*) AS n FROM ids GROUP BY ALL) USING (table_name)
    GROUP BY ALL
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status
FROM counted UNPIVOT (failures FOR test_name IN ("unique", not_null))
