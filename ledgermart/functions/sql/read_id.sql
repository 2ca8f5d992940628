TRY_CAST(regexp_extract($1, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
