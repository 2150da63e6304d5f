WITH shares AS (
    SELECT pooled_fund_id, fiscal_year, donor, sum(paid_amt) AS paid,
        paid::DOUBLE / sum(paid) OVER (PARTITION BY pooled_fund_id, fiscal_year) AS share
    FROM contributions
    WHERE donor IS NOT NULL AND pooled_fund_id IS NOT NULL AND fiscal_year IS NOT NULL
        AND source_fund_id IS NULL
    GROUP BY pooled_fund_id, fiscal_year, donor
    HAVING paid > 0
)
SELECT pooled_fund_id, fiscal_year, count(*) AS donor_count, sum(paid) AS paid_total,
    first(donor ORDER BY paid DESC, donor) AS top_donor, max(share) AS top_share,
    coalesce(max(share) FILTER (donor = 'United States'), 0) AS tracked_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY ALL
