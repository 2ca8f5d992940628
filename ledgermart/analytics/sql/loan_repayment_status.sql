WITH loans AS (
    SELECT *
    FROM keyed_loans
    WHERE COLUMNS(['account_id', 'loan_date', 'monthly_payment']) IS NOT NULL AND duration_months > 0
), schedule AS (
    SELECT loan_id,
           due::DATE AS due,
           EXISTS (SELECT 1
                   FROM postings AS p
                   WHERE p.account_id = loans.account_id
                     AND p.amount = monthly_payment
                     AND month_start(transaction_date) = months.due
                     AND direction = 'DEBIT'
                     AND k_symbol_code = 'UVER') AS is_paid
    FROM loans
    JOIN range(DATE '1900-01-01', DATE '1999-01-01', INTERVAL 1 MONTH) AS months (due)
        ON date_diff('month', loan_date, due) BETWEEN 1 AND duration_months
)
SELECT loan_id,
       account_id,
       count(due)::INTEGER AS months_due,
       (count(*) FILTER (is_paid))::INTEGER AS months_paid,
       (monthly_payment * count(*) FILTER (NOT is_paid))::DECIMAL(38, 2) AS arrears,
       min(due) FILTER (NOT is_paid) AS first_missed_month
FROM loans
LEFT JOIN schedule USING (loan_id)
GROUP BY loan_id, account_id, monthly_payment
