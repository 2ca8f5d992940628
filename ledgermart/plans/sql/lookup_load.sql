SELECT code_list,
       nullif(code, '') AS code,
       nullif(name, '') AS name,
       if(code_list = 'type', nullif(direction, ''), NULL) AS direction
FROM code_lookup
