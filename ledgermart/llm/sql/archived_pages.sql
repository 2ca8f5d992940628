WITH ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER copies AS holder,
           strlen(payload) >= 1000
               AND row_number() OVER (copies ORDER BY page_id DESC NULLS LAST) > 1 AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN holder END AS refers_to
FROM ranked
