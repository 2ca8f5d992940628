WITH happenings AS (
    SELECT branch_district_id AS district_id, year(day) AS year, kind, amount
    FROM (
        SELECT account_id, transaction_date, 'posting', signed_amount FROM postings
        UNION ALL SELECT account_id, loan_date, 'loan', amount FROM keyed_loans
        UNION ALL SELECT account_id, loan_date, 'trouble', NULL
        FROM keyed_loans WHERE status_code IN ('B', 'D')
        UNION ALL SELECT account_id, issued_date, 'card', NULL
        FROM keyed_cards JOIN keyed_rights USING (disp_id)
    ) AS dated (account_id, day, kind, amount)
    JOIN keyed_accounts USING (account_id)
)
SELECT district_id,
       year,
       count(*) FILTER (kind = 'posting') AS transactions,
       coalesce(sum(amount) FILTER (kind = 'posting'), 0) AS net_flow,
       count(*) FILTER (kind = 'loan') AS loans,
       coalesce(sum(amount) FILTER (kind = 'loan'), 0) AS loan_amount,
       count(*) FILTER (kind = 'trouble') AS troubled_loans,
       count(*) FILTER (kind = 'card') AS cards,
       net_flow::DOUBLE * 1000 / nullif(population, 0) AS net_flow_per_1000
FROM (SELECT district_id, population, unnest(range(1993, 1999))::INTEGER AS year FROM keyed_districts)
LEFT JOIN happenings USING (district_id, year)
GROUP BY district_id, year, population
