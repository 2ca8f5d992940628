SELECT district_id, district_name, unemployment_rate_1995, crimes_1995
FROM stg_district
WHERE district_id <> 69 AND unemployment_rate_1995 + crimes_1995 IS NULL
