SELECT read_integer(a1) AS district_id,
       trim_text(a2) AS district_name,
       trim_text(a3) AS region,
       read_integer(a4) AS population,
       read_integer(a5) AS municipalities_under_500,
       read_integer(a6) AS municipalities_500_1999,
       read_integer(a7) AS municipalities_2000_9999,
       read_integer(a8) AS municipalities_over_10000,
       read_integer(a9) AS number_of_cities,
       TRY_CAST(number_text(a10) AS DECIMAL(5, 1)) AS urban_ratio_pct,
       read_integer(a11) AS average_salary,
       TRY_CAST(number_text(a12) AS DECIMAL(4, 2)) AS unemployment_rate_1995,
       TRY_CAST(number_text(a13) AS DECIMAL(4, 2)) AS unemployment_rate_1996,
       read_integer(a14) AS entrepreneurs_per_1000,
       read_integer(a15) AS crimes_1995,
       read_integer(a16) AS crimes_1996
FROM raw_district
