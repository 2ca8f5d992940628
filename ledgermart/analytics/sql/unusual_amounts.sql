WITH kinds AS (
    SELECT account_id,
           direction,
           operation_code,
           k_symbol_code,
           list(amount ORDER BY amount) AS amounts,
           (count(*) + 1) // 2 AS middle
    FROM postings
    GROUP BY ALL
    HAVING count(*) >= 20
), usual AS (
    SELECT * EXCLUDE (amounts),
           list_sort([abs(a - median_amount) FOR a IN amounts])[middle] AS deviation
    FROM (SELECT *, amounts[middle] AS median_amount FROM kinds)
)
SELECT transaction_id,
       account_id,
       transaction_date,
       amount,
       median_amount,
       deviation::DECIMAL(38, 2) AS median_deviation
FROM postings
JOIN usual USING (account_id, direction, operation_code, k_symbol_code)
WHERE deviation > 0 AND amount - median_amount > 10 * deviation
