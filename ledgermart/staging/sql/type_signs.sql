SELECT code AS transaction_type_code, direction, if(direction = 'CREDIT', 1, -1) AS sign
FROM code_lookup
WHERE code_list = 'type' AND direction IN ('CREDIT', 'DEBIT')
