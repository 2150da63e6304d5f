SELECT chf_project_code, count(*) AS row_count, count(DISTINCT p) AS version_count,
    min(budget) AS min_budget, max(budget) AS max_budget,
    coalesce(sum(budget) - max(budget), 0) AS excess_budget
FROM fund_projects p
WHERE chf_project_code IS NOT NULL
GROUP BY chf_project_code
HAVING count(*) > 1
