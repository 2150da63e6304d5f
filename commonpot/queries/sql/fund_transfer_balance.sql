WITH received AS (
    SELECT pooled_fund_id, fiscal_year,
        sum(paid_amt) FILTER (source_fund_id IS NULL) AS given,
        sum(paid_amt) FILTER (source_fund_id IS NOT NULL) AS passed_in
    FROM fund_contributions
    GROUP BY ALL
),
sent AS (
    SELECT source_fund_id AS pooled_fund_id, fiscal_year, sum(paid_amt) AS passed_on
    FROM fund_contributions
    GROUP BY source_fund_id, fiscal_year
)
SELECT pooled_fund_id, fiscal_year, coalesce(given, 0) AS from_donors,
    coalesce(passed_in, 0) AS transferred_in, coalesce(passed_on, 0) AS transferred_out,
    from_donors + transferred_in - transferred_out AS retained
FROM received FULL JOIN sent USING (pooled_fund_id, fiscal_year)
WHERE pooled_fund_id IS NOT NULL AND fiscal_year IS NOT NULL
