regexp_replace($1, '^\p{Zs}+|\p{Zs}+$', '', 'g')
