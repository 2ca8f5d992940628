-- Both directions of every pair of accounts that share a private counterparty.
WITH private AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, partner_bank_code, partner_account FROM transfers)
    QUALIFY count(*) OVER (PARTITION BY partner_bank_code, partner_account) <= 10
)
SELECT DISTINCT a.account_id, b.account_id AS neighbour
FROM private AS a
JOIN private AS b USING (partner_bank_code, partner_account)
