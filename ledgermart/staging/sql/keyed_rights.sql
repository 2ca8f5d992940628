SELECT *
FROM (
    SELECT read_id(disp_id) AS disp_id,
           read_id(client_id) AS client_id,
           read_id(account_id) AS account_id,
           clean_code(type) AS right_type
    FROM (SELECT DISTINCT * FROM raw_disp)
)
QUALIFY count(disp_id) OVER (PARTITION BY disp_id) = 1
