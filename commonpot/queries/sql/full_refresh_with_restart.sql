SELECT 1 AS stage_no, 'donor_contributions' AS stage_name, 1 AS attempt_no,
    count(*) AS row_count, coalesce(sum(paid_amt), 0) AS paid_total
FROM donor_rows
UNION ALL
SELECT 2, 'global_donor_contributions', 1, count(*), coalesce(sum(received), 0)
FROM global_donor_rows
UNION ALL
SELECT 3, 'combined_summary', 2, count(*), sum(paid) FROM combined
UNION ALL
SELECT 4, 'map_table', 2, count(*), coalesce(sum(paid), 0)
FROM combined WHERE fund NOT IN ('TOTAL', 'CERF')
