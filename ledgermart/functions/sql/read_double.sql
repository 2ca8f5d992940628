TRY_CAST(number_text($1) AS DOUBLE)
