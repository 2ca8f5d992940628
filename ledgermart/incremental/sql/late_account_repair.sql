SELECT f.* REPLACE (
           surrogate_key(account_id) AS account_key,
           (SELECT min(district_key) FROM dim_district WHERE district_id = branch_district_id)
               AS branch_district_key
       )
FROM fact_with_account_id AS f
JOIN latest_account_messages USING (account_id)
WHERE f.account_key IS NULL
