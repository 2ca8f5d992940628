SELECT *, if(actual = expected, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'raw_account', 4500::BIGINT, count(*) FROM raw_account
    UNION ALL SELECT 'raw_card', 892, count(*) FROM raw_card
    UNION ALL SELECT 'raw_client', 5369, count(*) FROM raw_client
    UNION ALL SELECT 'raw_disp', 5369, count(*) FROM raw_disp
    UNION ALL SELECT 'raw_district', 77, count(*) FROM raw_district
    UNION ALL SELECT 'raw_loan', 682, count(*) FROM raw_loan
    UNION ALL SELECT 'raw_order', 6471, count(*) FROM raw_order
    UNION ALL SELECT 'raw_trans', 1056320, count(*) FROM raw_trans
) AS checks (check_name, expected, actual)
