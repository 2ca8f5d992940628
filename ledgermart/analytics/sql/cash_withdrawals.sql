SELECT *
FROM postings
WHERE direction = 'DEBIT' AND operation_code IN ('VYBER', 'VYBER KARTOU') AND k_symbol_code = 'N/A'
