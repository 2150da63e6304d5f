SELECT *,
    sum(paid_total - project_budget) OVER (PARTITION BY pooled_fund_id ORDER BY report_year)
        AS balance,
    project_budget::DOUBLE / nullif(paid_total, 0) AS budget_to_paid
FROM (
    SELECT pooled_fund_id, report_year, coalesce(sum(paid_amt), 0) AS paid_total,
        coalesce(sum(paid_amt) FILTER (donor = 'United States'), 0) AS donor_paid,
        count(chf_project_code) AS project_count, coalesce(sum(budget), 0) AS project_budget
    FROM (
        SELECT pooled_fund_id, fiscal_year AS report_year, donor, paid_amt FROM contributions
        UNION ALL BY NAME
        SELECT pooled_fund_id, allocation_year AS report_year, chf_project_code, budget
        FROM fund_projects
    )
    WHERE pooled_fund_id IS NOT NULL AND report_year IS NOT NULL
    GROUP BY ALL
)
