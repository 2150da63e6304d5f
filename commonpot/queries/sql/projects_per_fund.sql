SELECT pooled_fund_id, min(pooled_fund_name) AS fund_name, count(chf_project_code) AS project_count,
    coalesce(sum(budget), 0) AS total_budget, avg(budget)::DOUBLE AS average_budget
FROM (SELECT DISTINCT pooled_fund_id FROM donor_rows WHERE pooled_fund_id IS NOT NULL)
LEFT JOIN year_projects USING (pooled_fund_id)
GROUP BY pooled_fund_id
