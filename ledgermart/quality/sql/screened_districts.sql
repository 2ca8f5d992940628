SELECT *,
       read_integer(a1) AS id,
       CASE WHEN list_bool_or([v IS NOT NULL AND read_integer(v) IS NULL
                               FOR v IN [a1, a4, a5, a6, a7, a8, a9, a11, a14, a16]])
              OR a10 IS NOT NULL AND TRY_CAST(number_text(a10) AS DECIMAL(5, 1)) IS NULL
              OR a13 IS NOT NULL AND TRY_CAST(number_text(a13) AS DECIMAL(4, 2)) IS NULL
                THEN 'unreadable'
            WHEN a1 IS NULL
              OR read_integer(a1) <> 69
                 AND (TRY_CAST(number_text(a12) AS DECIMAL(4, 2)) IS NULL OR read_integer(a15) IS NULL)
                THEN 'missing'
            WHEN count(*) OVER (PARTITION BY read_integer(a1)) > 1 THEN 'conflict'
            ELSE 'accepted' END AS outcome
FROM (SELECT *, count(*) - 1 AS copies FROM raw_district GROUP BY ALL)
