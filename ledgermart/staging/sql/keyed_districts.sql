SELECT DISTINCT *
FROM dim_district
WHERE district_id IN (
    SELECT read_integer(a1) FROM (SELECT DISTINCT * FROM raw_district) GROUP BY 1 HAVING count(*) = 1
)
