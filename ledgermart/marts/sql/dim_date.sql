SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key,
       d::DATE AS full_date,
       year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month,
       monthname(d) AS month_name,
       month_start(d) AS month_start_date,
       dayname(d) AS day_of_week_name,
       isodow(d) > 5 AS is_weekend
FROM range(DATE '1993-01-01', DATE '1999-01-01', INTERVAL 1 DAY) AS days (d)
