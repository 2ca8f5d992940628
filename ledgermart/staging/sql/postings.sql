SELECT stg_trans.*, direction, (sign * amount)::DECIMAL(12, 2) AS signed_amount
FROM stg_trans
JOIN type_signs USING (transaction_type_code)
WHERE year(transaction_date) BETWEEN 1993 AND 1998
  AND transaction_id IS NOT NULL
  AND account_id IS NOT NULL
  AND amount IS NOT NULL
  AND balance_after IS NOT NULL
