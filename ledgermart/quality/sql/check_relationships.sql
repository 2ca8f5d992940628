WITH ids AS (
    SELECT table_name,
           column_name,
           read_id(row_id) AS row_id,
           if(column_name IN ('district_id', 'a1'), read_integer(value), read_id(value)) AS missing_id
    FROM raw_cells
    WHERE column_name IN ('account_id', 'district_id', 'a1', 'client_id', 'disp_id')
), links (column_name, parent_table, parent_column) AS (
    VALUES ('account_id', 'raw_account', 'account_id'),
           ('district_id', 'raw_district', 'a1'),
           ('client_id', 'raw_client', 'client_id'),
           ('disp_id', 'raw_disp', 'disp_id')
)
SELECT child.*
FROM ids AS child
JOIN links USING (column_name)
WHERE missing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1
                  FROM ids AS parent
                  WHERE parent.table_name = parent_table
                    AND parent.column_name = parent_column
                    AND parent.missing_id = child.missing_id)
