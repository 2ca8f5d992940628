SELECT *,
       sum(row_count) OVER (PARTITION BY transaction_type_code, operation_code, k_symbol_code)::BIGINT
           AS cleaned_row_count
FROM (
    SELECT type AS raw_type,
           operation AS raw_operation,
           k_symbol AS raw_k_symbol,
           clean_code(type) AS transaction_type_code,
           clean_code(operation) AS operation_code,
           clean_code(k_symbol) AS k_symbol_code,
           count(*) AS row_count
    FROM raw_trans
    GROUP BY type, operation, k_symbol
)
