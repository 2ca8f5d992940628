CASE WHEN read_id($1) BETWEEN 0 AND 999999
     THEN try_strptime((19000000 + read_id($1))::VARCHAR, '%Y%m%d')::DATE END
