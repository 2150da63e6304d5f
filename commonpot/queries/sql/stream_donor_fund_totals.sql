SELECT donor, fiscal_year, pooled_fund_id, pooled_fund_name AS fund,
    coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid,
    count(contribution_code) AS contribution_rows, max(paid_date) AS last_paid_date
FROM contributions
WHERE donor IS NOT NULL AND fiscal_year IS NOT NULL
    AND pooled_fund_id IS NOT NULL AND pooled_fund_name IS NOT NULL
GROUP BY ALL
