SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions
FROM (
    SELECT 'raw_account', read_id(account_id), list_value(*COLUMNS(*)) FROM raw_account
    UNION ALL SELECT 'raw_card', read_id(card_id), list_value(*COLUMNS(*)) FROM raw_card
    UNION ALL SELECT 'raw_client', read_id(client_id), list_value(*COLUMNS(*)) FROM raw_client
    UNION ALL SELECT 'raw_disp', read_id(disp_id), list_value(*COLUMNS(*)) FROM raw_disp
    UNION ALL SELECT 'raw_district', read_integer(a1), list_value(*COLUMNS(*)) FROM raw_district
    UNION ALL SELECT 'raw_loan', read_id(loan_id), list_value(*COLUMNS(*)) FROM raw_loan
    UNION ALL SELECT 'raw_order', read_id(order_id), list_value(*COLUMNS(*)) FROM raw_order
    UNION ALL SELECT 'raw_trans', read_id(trans_id), list_value(*COLUMNS(*)) FROM raw_trans
) AS raw_rows (table_name, key_value, content)
GROUP BY ALL
HAVING count(key_value) > 1
