SELECT pooled_fund_id, coalesce(sector_name, 'Unknown') AS sector_name,
    count(chf_project_code) AS project_count, coalesce(sum(budget), 0) AS total_budget,
    coalesce(sum(p.beneficiaries), 0)::BIGINT AS beneficiaries,
    (sum(budget) FILTER (p.beneficiaries > 0))::DOUBLE
        / sum(p.beneficiaries) FILTER (p.beneficiaries > 0 AND budget IS NOT NULL)
        AS budget_per_beneficiary,
    first(project_title ORDER BY budget DESC, project_title)
        FILTER (budget IS NOT NULL AND project_title IS NOT NULL) AS largest_project
FROM linked_by_id p
GROUP BY 1, 2
