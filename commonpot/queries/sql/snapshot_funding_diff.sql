WITH totals AS (
    SELECT is_new,
        regexp_replace(donor_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS donor,
        fiscal_year, pooled_fund_id,
        coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid
    FROM (
        SELECT *, false AS is_new FROM fund_contributions
        UNION ALL BY NAME SELECT *, true AS is_new FROM merged
    )
    WHERE donor_name IS NOT NULL AND fiscal_year IS NOT NULL AND pooled_fund_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT donor, fiscal_year, pooled_fund_id,
    CASE WHEN o.paid IS NULL THEN 'added' WHEN n.paid IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    coalesce(o.pledged, 0) AS old_pledged, coalesce(n.pledged, 0) AS new_pledged,
    coalesce(o.paid, 0) AS old_paid, coalesce(n.paid, 0) AS new_paid
FROM (FROM totals WHERE NOT is_new) o
FULL JOIN (FROM totals WHERE is_new) n USING (donor, fiscal_year, pooled_fund_id)
WHERE o.pledged IS DISTINCT FROM n.pledged OR o.paid IS DISTINCT FROM n.paid
