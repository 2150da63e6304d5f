SELECT country_name, count(project_id) AS project_count,
    coalesce(sum(total_amount_approved), 0) AS total_approved,
    row_number() OVER (ORDER BY total_approved DESC, country_name)::INT AS row_no
FROM global_projects
WHERE feed_year = 2026 AND country_name IS NOT NULL
GROUP BY country_name
