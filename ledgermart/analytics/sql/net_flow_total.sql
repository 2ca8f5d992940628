SELECT count(*) AS transactions, sum(signed_amount) AS net_flow FROM fact_transaction
