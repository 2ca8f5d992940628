SELECT *
FROM (
    SELECT read_id(order_id) AS order_id,
           read_id(account_id) AS account_id,
           nullif(trim_text(bank_to), '') AS partner_bank_code,
           normalize_numeric_id(account_to) AS partner_account,
           read_money(amount) AS amount
    FROM (SELECT DISTINCT * FROM raw_order)
)
QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1
