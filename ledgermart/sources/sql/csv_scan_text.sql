SELECT file_id,
       line_no,
       fields[list_position(header, 'trans_id')] AS trans_id,
       fields[list_position(header, 'account_id')] AS account_id,
       fields[list_position(header, 'date')] AS date,
       fields[list_position(header, 'type')] AS type,
       fields[list_position(header, 'operation')] AS operation,
       fields[list_position(header, 'amount')] AS amount,
       fields[list_position(header, 'balance')] AS balance,
       fields[list_position(header, 'k_symbol')] AS k_symbol,
       fields[list_position(header, 'bank')] AS bank,
       fields[list_position(header, 'account')] AS account
FROM split_file_lines
JOIN good_file_headers USING (file_id)
WHERE line_no > 1
