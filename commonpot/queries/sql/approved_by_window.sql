SELECT window_full_name, count(project_id) AS project_count,
    coalesce(sum(total_amount_approved), 0) AS total_approved,
    row_number() OVER (ORDER BY total_approved DESC, window_full_name)::INT AS row_no
FROM global_projects
WHERE feed_year = 2026 AND window_full_name IS NOT NULL
GROUP BY window_full_name
