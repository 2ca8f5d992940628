SELECT table_name, column_name, row_id, value AS raw_value
FROM raw_cells
WHERE table_name IN ('raw_trans', 'raw_account', 'raw_district')
  AND value IS NOT NULL
  AND CASE WHEN column_name IN ('trans_id', 'account_id') THEN read_id(value) IS NULL
           WHEN column_name = 'date' THEN yymmdd_to_date(value) IS NULL
           WHEN column_name IN ('amount', 'balance') THEN read_money(value) IS NULL
           WHEN column_name = 'a10' THEN TRY_CAST(number_text(value) AS DECIMAL(5, 1)) IS NULL
           WHEN column_name = 'a13' THEN TRY_CAST(number_text(value) AS DECIMAL(4, 2)) IS NULL
           WHEN column_name IN ('district_id', 'a1', 'a4', 'a5', 'a6', 'a7', 'a8', 'a9', 'a11',
                                'a14', 'a16') THEN read_integer(value) IS NULL END
