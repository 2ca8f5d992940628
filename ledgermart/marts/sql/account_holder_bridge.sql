SELECT account_id,
       client_id,
       is_owner,
       holders,
       1 / holders AS weight,
       coalesce(net_flow, 0)::DOUBLE / holders AS allocated_net_flow
FROM (
    SELECT account_id,
           client_id,
           bool_or(right_type = 'OWNER') AS is_owner,
           count(*) OVER (PARTITION BY account_id) AS holders
    FROM keyed_rights
    WHERE account_id IS NOT NULL AND client_id IS NOT NULL
    GROUP BY account_id, client_id
)
LEFT JOIN (SELECT account_id, sum(signed_amount) AS net_flow FROM postings GROUP BY 1)
    USING (account_id)
