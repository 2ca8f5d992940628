TRY_CAST(read_id($1) AS INTEGER)
