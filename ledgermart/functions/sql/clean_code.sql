coalesce(nullif(trim_text($1), ''), 'N/A')
