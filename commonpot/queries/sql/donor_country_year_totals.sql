WITH money AS (
    SELECT donor, fiscal_year, country,
        array_to_string(list_sort(list_distinct(list(name))), '; ') AS fund_names,
        coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid,
        count(contribution_code) AS contribution_rows
    FROM contributions JOIN places ON name = pooled_fund_name
    WHERE donor IS NOT NULL AND fiscal_year IS NOT NULL AND pooled_fund_id IS NOT NULL
    GROUP BY donor, fiscal_year, country
),
approved AS (
    SELECT donor, fiscal_year, country, count(chf_project_code) AS projects, sum(budget) AS budget
    FROM (SELECT DISTINCT donor, fiscal_year, pooled_fund_id FROM contributions) s
    JOIN fund_projects p ON allocation_year = fiscal_year AND p.pooled_fund_id = s.pooled_fund_id
    JOIN places ON name IS NOT DISTINCT FROM pooled_fund_name
    GROUP BY ALL
)
SELECT money.*, coalesce(projects, 0) AS project_count, coalesce(budget, 0) AS project_budget
FROM money LEFT JOIN approved USING (donor, fiscal_year, country)
