SELECT nullif(chf_project_code, '') AS chf_project_code, allocation_year, pooled_fund_id,
    nullif(pooled_fund_name, '') AS pooled_fund_name, nullif(country, '') AS country,
    nullif(organization_name, '') AS organization_name, nullif(project_title, '') AS project_title,
    nullif(project_summary, '') AS project_summary, budget, approval_date
FROM fund_projects p JOIN places ON name IS NOT DISTINCT FROM p.pooled_fund_name
