WITH compared AS (
    SELECT m.transaction_id,
           count(t.transaction_id) AS versions,
           min(concat_ws(',',
               if(m.account_id IS DISTINCT FROM t.account_id, 'account_id', NULL),
               if(m.amount IS DISTINCT FROM t.amount, 'amount', NULL),
               if(m.balance_after IS DISTINCT FROM t.balance_after, 'balance_after', NULL),
               if(m.k_symbol_code <> t.k_symbol_code, 'k_symbol_code', NULL),
               if(m.operation_code <> t.operation_code, 'operation_code', NULL),
               if(m.partner_account IS DISTINCT FROM t.partner_account, 'partner_account', NULL),
               if(m.partner_bank_code IS DISTINCT FROM t.partner_bank_code, 'partner_bank_code', NULL),
               if(m.transaction_date IS DISTINCT FROM t.transaction_date, 'transaction_date', NULL),
               if(m.transaction_type_code <> t.transaction_type_code, 'transaction_type_code', NULL)
           )) AS differences
    FROM latest_trans_messages AS m
    LEFT JOIN (SELECT DISTINCT * FROM stg_trans) AS t ON t.transaction_id = m.transaction_id
    GROUP BY 1
)
SELECT transaction_id,
       messages,
       CASE WHEN versions = 0 THEN 'missing'
            WHEN versions > 1 THEN 'ambiguous'
            WHEN differences <> '' THEN 'changed'
            ELSE 'same' END AS status,
       if(status = 'changed', differences, NULL) AS changed_columns
FROM compared
JOIN (SELECT transaction_id, count(*) AS messages FROM trans_messages GROUP BY 1)
    USING (transaction_id)
