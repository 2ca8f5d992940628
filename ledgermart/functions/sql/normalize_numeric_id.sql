TRY_CAST(nullif(read_double($1), 0) AS BIGINT)::VARCHAR
