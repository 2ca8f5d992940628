TRY_CAST(number_text($1) AS DECIMAL(12, 2))
