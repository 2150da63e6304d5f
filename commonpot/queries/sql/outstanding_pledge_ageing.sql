WITH pledges AS (
    SELECT 'CBPF' AS mechanism, donor, DATE '2026-09-30' - pledge_date::DATE AS age,
        coalesce(pledge_amt, 0) - coalesce(paid_amt, 0) AS owed
    FROM contributions
    UNION ALL
    SELECT 'CERF', tidy_donor, DATE '2026-09-30' - pledge_date::DATE, outstanding FROM global_flat
)
SELECT mechanism, coalesce(donor, '') AS donor,
    CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age IS NOT NULL THEN '0-90'
        ELSE 'undated' END AS age_band,
    count(*) AS open_rows, sum(owed) AS open_amount, max(age)::INT AS oldest_days
FROM pledges
WHERE owed > 0
GROUP BY 1, 2, 3
