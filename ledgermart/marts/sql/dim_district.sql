SELECT surrogate_key(district_id) AS district_key,
       *,
       round(crimes_1996::BIGINT * 10000 / nullif(population, 0)) / 10 AS crimes_per_1000_1996
FROM stg_district
