WITH RECURSIVE payments AS (
    SELECT direction,
           amount::DOUBLE AS amount,
           {node_kind: 'account', node_id: account_id::VARCHAR} AS ours,
           {node_kind: 'counterparty', node_id: partner_bank_code || '/' || partner_account} AS theirs
    FROM transfers
    WHERE amount > 0
), edges AS (
    SELECT if(direction = 'DEBIT', ours, theirs) AS payer,
           if(direction = 'DEBIT', theirs, ours) AS payee,
           sum(amount) / sum(sum(amount)) OVER (PARTITION BY payer) AS part
    FROM payments
    GROUP BY 1, 2
), moves AS (
    -- The empty move from each node to itself keeps nodes that receive nothing.
    SELECT * FROM edges
    UNION ALL SELECT DISTINCT node, node, 0 FROM (SELECT unnest([ours, theirs]) AS node FROM payments)
), scores (iteration, node, score) AS (
    SELECT 0, payer, 1 / count(*) OVER () FROM moves GROUP BY payer
    UNION ALL
    SELECT iteration + 1,
           payee,
           0.85 * sum(score * part)
               + (0.15 + 0.85 * (1 - sum(sum(score * part)) OVER ())) / count(*) OVER ()
    FROM scores
    JOIN moves ON payer = node
    WHERE iteration < 20
    GROUP BY iteration, payee
)
SELECT unnest(node), score FROM scores WHERE iteration = 20
