SELECT dim_date.*,
       count(transaction_date_key) AS transactions,
       coalesce(sum(signed_amount), 0) AS net_flow
FROM dim_date
LEFT JOIN fact_transaction ON date_key = transaction_date_key
GROUP BY ALL
