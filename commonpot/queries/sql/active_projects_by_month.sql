SELECT pooled_fund_id, month_start,
    count(*) AS active_projects, coalesce(sum(budget), 0) AS active_budget,
    count(*) FILTER (start_date >= month_start) AS starting_projects,
    count(*) FILTER (end_date <= last_day(month_start)) AS ending_projects
FROM fund_projects
JOIN (SELECT make_date(2026, n, 1) AS month_start FROM range(1, 13) months(n))
    ON start_date <= last_day(month_start) AND end_date >= month_start
WHERE pooled_fund_id IS NOT NULL AND start_date <= end_date
GROUP BY ALL
