SELECT donor, payments, delays[(payments + 1) // 2]::INT AS median_days,
    delays[(9 * payments + 9) // 10]::INT AS p90_days, weighted_mean_days
FROM (
    SELECT donor, count(*) AS payments, list_sort(list(delay)) AS delays,
        sum(delay::INT * paid_amt)::DOUBLE / sum(paid_amt) AS weighted_mean_days
    FROM (SELECT *, paid_date::DATE - pledge_date::DATE AS delay FROM contributions)
    WHERE donor IS NOT NULL AND delay IS NOT NULL AND paid_amt > 0
    GROUP BY donor
)
