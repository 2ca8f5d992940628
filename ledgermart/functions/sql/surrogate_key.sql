md5(coalesce($1::VARCHAR, '_dbt_utils_surrogate_key_null_'))
