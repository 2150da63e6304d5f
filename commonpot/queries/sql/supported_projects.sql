SELECT pooled_fund_name, organization_name, organization_type, project_title, budget, project_status
FROM linked_by_name
