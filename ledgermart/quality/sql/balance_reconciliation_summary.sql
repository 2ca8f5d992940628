SELECT *, abs(difference::DOUBLE / nullif(final_balance_total, 0)::DOUBLE) AS relative_difference
FROM (
    SELECT count(*) AS accounts,
           count(*) FILTER (residual <> 0) AS accounts_off,
           coalesce(sum(r.signed_total), 0) AS signed_total,
           coalesce(sum(final_balance), 0) AS final_balance_total,
           coalesce(sum(r.signed_total) - sum(final_balance), 0) AS difference,
           coalesce(max(abs(residual)), 0) AS largest_residual
    FROM balance_reconciliation AS r
    WHERE final_balance IS NOT NULL
)
