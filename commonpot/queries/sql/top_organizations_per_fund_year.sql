SELECT pooled_fund_id, allocation_year,
    row_number() OVER (
        fund_year ORDER BY total_budget DESC, organization_name, organization_type
    )::INT AS row_no,
    organization_name, organization_type, total_budget, project_count,
    total_budget::DOUBLE / nullif(sum(total_budget) OVER fund_year, 0) AS budget_share
FROM (
    SELECT pooled_fund_id, allocation_year, organization_name, organization_type,
        coalesce(sum(budget), 0) AS total_budget, count(chf_project_code) AS project_count
    FROM fund_projects
    WHERE pooled_fund_id IS NOT NULL AND allocation_year IS NOT NULL
        AND organization_name IS NOT NULL AND organization_type IS NOT NULL
    GROUP BY ALL
)
WINDOW fund_year AS (PARTITION BY pooled_fund_id, allocation_year)
QUALIFY row_no <= 20
