SELECT donor, count(past) AS years_used, regr_slope(paid::DOUBLE, past) AS yearly_trend,
    greatest(regr_intercept(paid::DOUBLE, past), 0) AS forecast_paid,
    coalesce(sum(paid) FILTER (fiscal_year = 2026), 0) AS actual_paid
FROM (
    SELECT donor, fiscal_year, CASE WHEN fiscal_year < 2026 THEN fiscal_year - 2026 END AS past,
        coalesce(sum(paid_amt), 0) AS paid
    FROM contributions
    WHERE donor IS NOT NULL
    GROUP BY donor, fiscal_year
)
GROUP BY donor
HAVING years_used >= 3
