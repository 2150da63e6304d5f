SELECT pooled_fund_id, fiscal_year, count(*) AS row_count,
    coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid
FROM merged
WHERE pooled_fund_id IS NOT NULL AND fiscal_year IS NOT NULL
GROUP BY ALL
