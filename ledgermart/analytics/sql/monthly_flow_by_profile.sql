SELECT *,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY month_start_date, direction), 0)::DOUBLE
           AS amount_share
FROM (
    SELECT month_start_date,
           direction,
           operation_name,
           k_symbol_name,
           count(*) AS transactions,
           count(*) FILTER (is_weekend) AS weekend_transactions,
           coalesce(sum(amount), 0) AS amount
    FROM dated_facts
    JOIN dim_transaction_profile USING (transaction_profile_key)
    GROUP BY ALL
)
