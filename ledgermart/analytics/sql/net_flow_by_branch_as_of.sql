SELECT year(transaction_date)::INTEGER AS year,
       held.branch_district_id,
       count(*) AS transactions,
       sum(signed_amount) AS net_flow,
       count(*) FILTER (held.branch_district_id IS DISTINCT FROM today.branch_district_id)
           AS moved_transactions
FROM postings AS p
LEFT JOIN dim_account_history AS held
    ON held.account_id = p.account_id
   AND coalesce(epoch_us(held.valid_from) <= epoch_us(transaction_date), true)
   AND coalesce(epoch_us(held.valid_to) > epoch_us(transaction_date), true)
LEFT JOIN dim_account_history AS today ON today.account_id = p.account_id AND today.is_current
GROUP BY ALL
