WITH totals AS (
    SELECT account_id,
           count(transaction_id) AS transactions,
           coalesce(sum(amount) FILTER (direction = 'CREDIT'), 0) AS credits,
           coalesce(sum(paid), 0) AS debits,
           coalesce(sum(paid) FILTER (k_symbol_code = 'SIPO'), 0) AS household_paid,
           coalesce(sum(paid) FILTER (k_symbol_code = 'POJISTNE'), 0) AS insurance_paid,
           coalesce(sum(paid) FILTER (k_symbol_code = 'UVER'), 0) AS loan_paid,
           count(DISTINCT partner_bank_code || '/' || partner_account) AS counterparties,
           min(transaction_date) AS first_date,
           max(transaction_date) AS last_date,
           last(balance_after ORDER BY transaction_date, transaction_id, balance_after)
               AS final_balance
    FROM keyed_accounts
    LEFT JOIN (SELECT *, if(direction = 'DEBIT', amount, NULL) AS paid FROM postings)
        USING (account_id)
    GROUP BY account_id
), payees AS (
    SELECT account_id, partner_bank_code AS main_payee_bank, partner_account AS main_payee_account
    FROM transfers
    WHERE direction = 'DEBIT'
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY sum(amount) DESC, partner_bank_code, partner_account
    ) = 1
)
SELECT * FROM totals LEFT JOIN payees USING (account_id)
