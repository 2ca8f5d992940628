SELECT *
FROM (
    SELECT read_id(client_id) AS client_id,
           read_integer(birth_number) AS birth_number,
           read_integer(district_id) AS district_id
    FROM (SELECT DISTINCT * FROM raw_client)
)
QUALIFY count(client_id) OVER (PARTITION BY client_id) = 1
