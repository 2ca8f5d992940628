SELECT md5(concat_ws('-', transaction_type_code, operation_code, k_symbol_code))
           AS transaction_profile_key,
       transaction_type_code,
       coalesce(labels['type/' || transaction_type_code], 'Unknown') AS transaction_type_name,
       operation_code,
       coalesce(labels['operation/' || operation_code], 'Unknown') AS operation_name,
       k_symbol_code,
       coalesce(labels['k_symbol/' || k_symbol_code], 'Unknown') AS k_symbol_name,
       coalesce(directions['type/' || transaction_type_code], 'UNKNOWN') AS direction
FROM (SELECT DISTINCT transaction_type_code, operation_code, k_symbol_code FROM stg_trans),
     (SELECT map_from_entries(list((code_list || '/' || code, name))) AS labels,
             map_from_entries(list((code_list || '/' || code, direction))) AS directions
      FROM code_lookup)
