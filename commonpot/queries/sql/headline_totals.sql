SELECT
    (SELECT coalesce(sum(pledge_amt), 0) FROM donor_rows) AS pledged,
    (SELECT coalesce(sum(paid_amt), 0) FROM donor_rows) AS paid,
    (SELECT count(DISTINCT pooled_fund_id) FROM donor_rows) AS funds_supported,
    count(chf_project_code) AS project_count, coalesce(sum(budget), 0) AS project_budget,
    count(DISTINCT organization_name) AS organization_count,
    count(DISTINCT country) FILTER (country <> '') AS country_count
FROM linked_by_id LEFT JOIN places ON name = pooled_fund_name
