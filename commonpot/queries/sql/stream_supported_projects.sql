SELECT chf_project_code, allocation_year, pooled_fund_id, organization_name, budget
FROM fund_projects p
WHERE EXISTS (
    FROM donor_history d WHERE fiscal_year = allocation_year AND d.pooled_fund_id = p.pooled_fund_id
)
