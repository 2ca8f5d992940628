SELECT account_id,
       transaction_date,
       partner_bank_code,
       partner_account,
       amount,
       count(DISTINCT transaction_id) AS payments,
       min(transaction_id) AS first_transaction_id,
       (amount * (payments - 1))::DECIMAL(38, 2) AS excess_amount
FROM transfers
WHERE direction = 'DEBIT' AND amount > 0
GROUP BY 1, 2, 3, 4, 5
HAVING payments > 1
