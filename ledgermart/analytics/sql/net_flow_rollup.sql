SELECT CASE grouping(region, district_id, year)
           WHEN 0 THEN 'year' WHEN 1 THEN 'district' WHEN 3 THEN 'region' ELSE 'total'
       END AS grain,
       region,
       district_id,
       year,
       count(*) AS transactions,
       count(DISTINCT account_key) AS accounts,
       sum(signed_amount) AS net_flow
FROM dated_facts
JOIN dim_district ON district_key = branch_district_key
GROUP BY ROLLUP (region, district_id, year)
HAVING count(*) > 0
