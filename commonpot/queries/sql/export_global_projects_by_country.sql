SELECT country_name, row_number() OVER (ORDER BY country_name)::INT AS slice_no, slice_label,
    count(*) OVER (PARTITION BY slice_label) > 1 AS label_shared, row_count, approved_total
FROM (
    SELECT country_name,
        left(regexp_replace('CERF_' || country_name, '[\[\]:*?/\\]', '', 'g'), 31) AS slice_label,
        count(*) AS row_count, coalesce(sum(total_amount_approved), 0) AS approved_total
    FROM global_projects
    WHERE feed_year = 2026 AND country_name IS NOT NULL
    GROUP BY country_name
)
