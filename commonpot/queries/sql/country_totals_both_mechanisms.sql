SELECT report_year, country,
    count(chf_project_code) AS fund_project_count, coalesce(sum(budget), 0) AS fund_budget,
    count(project_id) AS global_project_count,
    coalesce(sum(total_amount_approved), 0) AS global_approved,
    fund_budget + global_approved AS total_approved
FROM (
    SELECT allocation_year AS report_year, pooled_fund_name AS spelled, chf_project_code, budget
    FROM fund_projects
    UNION ALL BY NAME
    SELECT feed_year AS report_year, country_name AS spelled, project_id, total_amount_approved
    FROM global_projects
)
JOIN places ON name IS NOT DISTINCT FROM spelled
WHERE report_year IS NOT NULL
GROUP BY report_year, country
