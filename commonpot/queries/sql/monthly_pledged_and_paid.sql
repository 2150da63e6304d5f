WITH movements AS (
    SELECT pooled_fund_id, date_trunc('month', pledge_date)::DATE AS month_start, pledge_amt
    FROM donor_history WHERE pledge_date IS NOT NULL AND pledge_amt IS NOT NULL
    UNION ALL BY NAME
    SELECT pooled_fund_id, date_trunc('month', paid_date)::DATE AS month_start, paid_amt
    FROM donor_history WHERE paid_date IS NOT NULL AND paid_amt IS NOT NULL
),
calendar AS (
    SELECT pooled_fund_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM movements
    WHERE pooled_fund_id IS NOT NULL
    GROUP BY pooled_fund_id
)
SELECT *, sum(pledged - paid) OVER (PARTITION BY pooled_fund_id ORDER BY month_start) AS outstanding
FROM (
    SELECT pooled_fund_id, month_start,
        coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid
    FROM calendar LEFT JOIN movements USING (pooled_fund_id, month_start)
    GROUP BY ALL
)
