-- The number in a text without its outer white space, or empty text if there is none.
regexp_extract($1, '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
