SELECT agency_name, agency_short_name, count(project_id) AS project_count,
    coalesce(sum(total_amount_approved), 0) AS total_approved,
    row_number() OVER (ORDER BY total_approved DESC, agency_name, agency_short_name)::INT AS row_no
FROM global_projects
WHERE feed_year = 2026 AND agency_name IS NOT NULL AND agency_short_name IS NOT NULL
GROUP BY agency_name, agency_short_name
