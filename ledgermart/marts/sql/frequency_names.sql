SELECT code AS statement_frequency_code, name FROM code_lookup WHERE code_list = 'frequency'
