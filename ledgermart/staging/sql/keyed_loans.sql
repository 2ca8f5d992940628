SELECT *
FROM (
    SELECT read_id(loan_id) AS loan_id,
           read_id(account_id) AS account_id,
           yymmdd_to_date(date) AS loan_date,
           read_money(amount) AS amount,
           read_integer(duration) AS duration_months,
           read_money(payments) AS monthly_payment,
           clean_code(status) AS status_code
    FROM (SELECT DISTINCT * FROM raw_loan)
)
QUALIFY count(loan_id) OVER (PARTITION BY loan_id) = 1
