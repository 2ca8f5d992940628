SELECT surrogate_key(client_id) AS client_key,
       client_id,
       coalesce(as_man, as_woman) AS birth_date,
       CASE WHEN as_man IS NOT NULL THEN 'M' WHEN as_woman IS NOT NULL THEN 'F' END AS sex,
       (SELECT min(district_key) FROM dim_district AS d WHERE d.district_id = c.district_id)
           AS home_district_key
FROM (
    SELECT *, yymmdd_to_date(plain) AS as_man, yymmdd_to_date(shifted) AS as_woman
    FROM (
        SELECT *,
               birth_number::VARCHAR AS plain,
               (birth_number::BIGINT - 5000)::VARCHAR AS shifted
        FROM keyed_clients
    )
) AS c
