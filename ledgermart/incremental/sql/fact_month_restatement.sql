WITH versions AS (
    SELECT * EXCLUDE (is_after), bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there
    FROM (
        SELECT *, false AS is_after FROM keyed_trans
        UNION ALL SELECT * EXCLUDE (feed_id), true FROM merged_trans
    )
    GROUP BY ALL
)
SELECT coalesce(strftime(transaction_date, '%Y%m')::INTEGER, 0) AS month_key,
       count(*) FILTER (was_there) AS rows_before,
       count(*) FILTER (is_there) AS rows_after,
       coalesce(sum(sign * amount) FILTER (was_there), 0) AS net_flow_before,
       coalesce(sum(sign * amount) FILTER (is_there), 0) AS net_flow_after,
       bool_or(was_there <> is_there) AS restated
FROM versions
LEFT JOIN type_signs USING (transaction_type_code)
GROUP BY ALL
