SELECT *,
       (row_number() OVER (w ORDER BY md5(transaction_id::VARCHAR), transaction_id))::INTEGER AS draw_no,
       count(*) OVER w AS stratum_size,
       stratum_size / least(stratum_size, 100) AS weight
FROM (SELECT DISTINCT year(transaction_date)::INTEGER AS year, operation_code, transaction_id
      FROM postings)
WINDOW w AS (PARTITION BY year, operation_code)
QUALIFY draw_no <= 100
