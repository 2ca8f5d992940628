WITH flows AS (
    SELECT district_id,
           grid.month_start_date,
           count(date_key) AS transactions,
           coalesce(sum(signed_amount), 0) AS net_flow
    FROM (SELECT DISTINCT district_id, district_key, month_start_date
          FROM dim_district JOIN dim_date ON district_id IS NOT NULL) AS grid
    LEFT JOIN dated_facts AS f
        ON branch_district_key = district_key AND f.month_start_date = grid.month_start_date
    GROUP BY ALL
)
SELECT *,
       sum(net_flow) OVER (PARTITION BY district_id, year(month_start_date) ORDER BY month_start_date)
           AS year_to_date_flow,
       sum(net_flow) OVER (w ROWS 2 PRECEDING) AS trailing_3_month_flow,
       lag(net_flow, 12) OVER w AS previous_year_flow
FROM flows
WINDOW w AS (PARTITION BY district_id ORDER BY month_start_date)
