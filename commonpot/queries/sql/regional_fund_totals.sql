SELECT fiscal_year, is_regional,
    if(is_regional, regexp_extract(pooled_fund_name, '^[^(]*\(([^)]*)\)', 1), '') AS scheme,
    count(DISTINCT pooled_fund_name) AS fund_count,
    coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid,
    pledged - paid AS outstanding
FROM (
    SELECT *, regexp_matches(pooled_fund_name, 'RhPF|ESAHF|AP-RHPF') AS is_regional
    FROM donor_history
    WHERE fiscal_year IS NOT NULL AND pooled_fund_name IS NOT NULL
)
GROUP BY 1, 2, 3
