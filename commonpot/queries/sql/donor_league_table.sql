WITH payments AS (
    SELECT fiscal_year AS report_year, donor AS spelled, paid_amt FROM contributions
    UNION ALL BY NAME
    SELECT contribution_year AS report_year, tidy_donor AS spelled, received FROM global_flat
),
donors AS (
    SELECT report_year, coalesce(canonical, spelled) AS donor,
        coalesce(sum(paid_amt), 0) AS country_paid, coalesce(sum(received), 0) AS global_paid,
        country_paid + global_paid AS total_paid
    FROM payments LEFT JOIN name_aliases ON alias_kind = 'donor' AND alias_name = spelled
    WHERE report_year IS NOT NULL AND spelled IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY report_year ORDER BY total_paid DESC) AS donor_rank,
    total_paid::DOUBLE / nullif(sum(total_paid) OVER (PARTITION BY report_year), 0) AS paid_share
FROM donors
