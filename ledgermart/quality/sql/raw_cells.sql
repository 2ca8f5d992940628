-- Every cell of the eight raw tables, with the untouched id of its row.
SELECT 'raw_account' AS table_name, * FROM (SELECT account_id AS row_id, * FROM raw_account)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL SELECT 'raw_card', * FROM (SELECT card_id AS row_id, * FROM raw_card)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL SELECT 'raw_client', * FROM (SELECT client_id AS row_id, * FROM raw_client)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL SELECT 'raw_disp', * FROM (SELECT disp_id AS row_id, * FROM raw_disp)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL SELECT 'raw_district', * FROM (SELECT a1 AS row_id, * FROM raw_district)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL SELECT 'raw_loan', * FROM (SELECT loan_id AS row_id, * FROM raw_loan)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL SELECT 'raw_order', * FROM (SELECT order_id AS row_id, * FROM raw_order)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL SELECT 'raw_trans', * FROM (SELECT trans_id AS row_id, * FROM raw_trans)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
