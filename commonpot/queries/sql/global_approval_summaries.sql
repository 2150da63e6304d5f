SELECT summary_name, group_name, short_name, count(project_id) AS project_count,
    coalesce(sum(total_amount_approved), 0) AS total_approved,
    row_number() OVER (
        PARTITION BY summary_name ORDER BY total_approved DESC, group_name, short_name
    )::INT AS row_no
FROM approval_keys
WHERE feed_year = 2026 AND group_name IS NOT NULL AND short_name IS NOT NULL
GROUP BY summary_name, group_name, short_name
