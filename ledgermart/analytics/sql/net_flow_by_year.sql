SELECT year, count(*) AS transactions, sum(signed_amount) AS net_flow
FROM dated_facts
GROUP BY ALL
ORDER BY ALL
