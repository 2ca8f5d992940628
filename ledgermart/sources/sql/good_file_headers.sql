SELECT file_id, fields AS header
FROM split_file_lines
WHERE line_no = 1
  AND list_has_all(fields, ['trans_id', 'account_id', 'date', 'type', 'operation',
                            'amount', 'balance', 'k_symbol', 'bank', 'account'])
