SELECT feed_year, summary_name,
    count(DISTINCT (group_name, short_name)) FILTER (NOT dropped) AS group_count,
    coalesce(sum(total_amount_approved) FILTER (NOT dropped), 0) AS summary_total,
    count(*) FILTER (dropped) AS dropped_rows,
    coalesce(sum(total_amount_approved) FILTER (dropped), 0) AS dropped_total,
    coalesce(sum(total_amount_approved), 0) AS grand_total
FROM (SELECT *, group_name IS NULL OR short_name IS NULL AS dropped FROM approval_keys)
GROUP BY ALL
