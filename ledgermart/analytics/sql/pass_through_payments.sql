SELECT DISTINCT account_id,
       c.transaction_id AS credit_id,
       c.transaction_date AS credit_date,
       c.amount AS credit_amount,
       d.transaction_id AS debit_id,
       d.transaction_date AS debit_date,
       d.amount AS debit_amount,
       d.partner_bank_code
FROM postings AS c
JOIN postings AS d USING (account_id)
WHERE c.direction = 'CREDIT'
  AND c.amount >= 50000
  AND d.direction = 'DEBIT'
  AND d.partner_bank_code IS NOT NULL
  AND d.transaction_date BETWEEN c.transaction_date AND c.transaction_date + 5
  AND d.amount BETWEEN c.amount * 0.8 AND c.amount
