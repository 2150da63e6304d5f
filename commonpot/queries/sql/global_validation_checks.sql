WITH approved AS (SELECT * FROM global_projects WHERE feed_year = 2026),
own AS (FROM global_donor_rows)
SELECT 1 AS check_no, 'CERF contribution rows' AS check_name, count(*)::TEXT AS check_value
FROM global_contributions WHERE contribution_year = 2026
UNION ALL SELECT 2, 'CERF project rows', count(*)::TEXT FROM approved
UNION ALL SELECT 3, 'USG CERF contribution rows', count(*)::TEXT FROM own
UNION ALL SELECT 4, 'USG donor name used', 'United States of America'
UNION ALL SELECT 5, 'CERF year', '2026'
UNION ALL SELECT 6, 'USG pledged total', coalesce(sum(pledged), 0)::TEXT FROM own
UNION ALL SELECT 7, 'USG committed total', coalesce(sum(commitment), 0)::TEXT FROM own
UNION ALL SELECT 8, 'USG received / paid total', coalesce(sum(received), 0)::TEXT FROM own
UNION ALL SELECT 9, 'USG outstanding total', coalesce(sum(outstanding), 0)::TEXT FROM own
UNION ALL SELECT 10, 'CERF project countries', count(DISTINCT country_name)::TEXT FROM approved
UNION ALL SELECT 11, 'CERF project agencies', count(DISTINCT agency_name)::TEXT FROM approved
UNION ALL SELECT 12, 'CERF project sectors', count(DISTINCT project_sector_name)::TEXT FROM approved
UNION ALL
SELECT 13, 'Total CERF amount approved', coalesce(sum(total_amount_approved), 0)::TEXT FROM approved
