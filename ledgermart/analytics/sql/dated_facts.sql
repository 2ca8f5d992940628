SELECT * FROM fact_transaction JOIN dim_date ON date_key = transaction_date_key
