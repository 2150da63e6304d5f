WITH typed AS (SELECT *, coalesce(organization_type, 'Unknown') AS kind FROM linked_by_id),
totals AS (
    SELECT grain, fund AS pooled_fund_id, shown_type AS organization_type,
        count(chf_project_code) AS project_count,
        count(DISTINCT organization_name) AS organization_count,
        coalesce(sum(budget), 0) AS total_budget
    FROM (
        SELECT 'fund_type' AS grain, pooled_fund_id AS fund, kind AS shown_type, * FROM typed
        UNION ALL SELECT 'fund', pooled_fund_id, NULL, * FROM typed
        UNION ALL SELECT 'type', NULL, kind, * FROM typed
        UNION ALL SELECT 'total', NULL, NULL, * FROM typed
    )
    GROUP BY grain, fund, shown_type
)
SELECT *, total_budget::DOUBLE / nullif((
    SELECT sum(budget) FROM typed
    WHERE totals.grain <> 'fund_type' OR typed.pooled_fund_id = totals.pooled_fund_id
), 0) AS budget_share
FROM totals
