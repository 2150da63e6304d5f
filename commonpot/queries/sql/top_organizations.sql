SELECT organization_name, organization_type,
    coalesce(sum(budget), 0) AS total_budget, count(chf_project_code) AS project_count,
    row_number() OVER (ORDER BY total_budget DESC, organization_name, organization_type)::INT
        AS row_no
FROM linked_by_name
WHERE organization_name IS NOT NULL AND organization_type IS NOT NULL
GROUP BY organization_name, organization_type
QUALIFY row_no <= 20
