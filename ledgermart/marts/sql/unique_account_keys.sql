SELECT account_id, surrogate_key(account_id) AS account_key, district_key AS branch_district_key
FROM keyed_accounts
LEFT JOIN keyed_districts ON district_id = branch_district_id
