SELECT organization_name, organization_type,
    coalesce(sum(budget), 0) AS total_budget, count(chf_project_code) AS project_count
FROM linked_by_name
WHERE organization_name IS NOT NULL AND organization_type IS NOT NULL
GROUP BY ALL
