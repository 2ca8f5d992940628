WITH versions AS (
    SELECT 'raw_district' AS table_name, outcome, copies FROM screened_districts
    UNION ALL SELECT 'raw_account', outcome, copies FROM screened_accounts
    UNION ALL SELECT 'raw_trans', outcome, copies FROM screened_trans
)
SELECT table_name, outcome, count(*) AS row_count FROM versions GROUP BY ALL
UNION ALL
SELECT table_name, 'copy', sum(copies)::BIGINT FROM versions WHERE copies > 0 GROUP BY table_name
