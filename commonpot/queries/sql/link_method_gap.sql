SELECT allocation_year, pooled_fund_id, pooled_fund_name,
    CASE WHEN NOT by_name THEN 'id_only' WHEN NOT by_id THEN 'name_only' ELSE 'both' END
        AS link_kind,
    count(*) AS project_rows, coalesce(sum(budget), 0) AS budget_total
FROM (
    SELECT *,
        EXISTS (
            FROM donor_history d
            WHERE fiscal_year = allocation_year AND d.pooled_fund_id = p.pooled_fund_id
        ) AS by_id,
        EXISTS (
            FROM donor_history d
            WHERE fiscal_year = allocation_year AND d.pooled_fund_name = p.pooled_fund_name
        ) AS by_name
    FROM fund_projects p
)
WHERE by_id OR by_name
GROUP BY 1, 2, 3, 4
