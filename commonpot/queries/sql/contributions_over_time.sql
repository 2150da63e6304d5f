WITH yearly AS (
    SELECT donor, pooled_fund_id, fiscal_year,
        coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid
    FROM contributions
    WHERE donor IS NOT NULL AND pooled_fund_id IS NOT NULL AND fiscal_year IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, coalesce(b.paid, 0) AS previous_paid,
    CASE WHEN b.paid > 0 THEN (y.paid - b.paid)::DOUBLE / b.paid END AS growth,
    sum(y.paid) OVER (PARTITION BY y.donor, y.pooled_fund_id ORDER BY y.fiscal_year)
        AS cumulative_paid
FROM yearly y
LEFT JOIN yearly b
    ON b.donor = y.donor AND b.pooled_fund_id = y.pooled_fund_id
        AND b.fiscal_year = y.fiscal_year - 1
