SELECT nullif(COLUMNS(*), '') FROM raw_order
