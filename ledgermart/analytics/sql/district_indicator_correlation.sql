WITH averages AS (
    SELECT branch_district_id AS district_id, avg(balance) AS y
    FROM (SELECT account_id, arg_max(balance, transaction_date) AS balance FROM day_closings GROUP BY 1)
    JOIN keyed_accounts USING (account_id)
    GROUP BY 1
), indicators (indicator, place) AS (
    VALUES ('urban_ratio_pct', 1), ('average_salary', 2), ('unemployment_rate_1995', 3),
           ('entrepreneurs_per_1000', 4), ('crimes_per_1000_1996', 5)
), points AS (
    SELECT indicator,
           y,
           [urban_ratio_pct, average_salary, unemployment_rate_1995, entrepreneurs_per_1000,
            crimes_per_1000_1996][place] AS x
    FROM averages JOIN keyed_districts USING (district_id), indicators
    WHERE x IS NOT NULL
)
SELECT indicator,
       count(x) AS districts,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_slope(y, x), NULL) AS slope
FROM indicators
LEFT JOIN points USING (indicator)
GROUP BY indicator
