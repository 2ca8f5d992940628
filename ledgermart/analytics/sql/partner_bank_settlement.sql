SELECT partner_bank_code,
       transaction_date,
       count(*) AS transactions,
       count(DISTINCT partner_account) AS partner_accounts,
       coalesce(sum(amount) FILTER (direction = 'CREDIT'), 0) AS incoming,
       coalesce(sum(amount) FILTER (direction = 'DEBIT'), 0) AS outgoing,
       sum(sum(signed_amount)) OVER (PARTITION BY partner_bank_code ORDER BY transaction_date)
           AS net_position
FROM postings
WHERE partner_bank_code IS NOT NULL
GROUP BY partner_bank_code, transaction_date
