SELECT *
FROM (
    SELECT read_id(card_id) AS card_id,
           read_id(disp_id) AS disp_id,
           clean_code(type) AS card_type,
           yymmdd_to_date(issued) AS issued_date
    FROM (SELECT DISTINCT * FROM raw_card)
)
QUALIFY count(card_id) OVER (PARTITION BY card_id) = 1
