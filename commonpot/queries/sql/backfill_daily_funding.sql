WITH report_dates AS (
    SELECT DISTINCT received_at::DATE AS report_date FROM contribution_updates
),
daily_winners AS (
    SELECT *
    FROM report_dates JOIN contribution_updates ON received_at::DATE <= report_date
    WHERE contribution_code IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_date, contribution_code ORDER BY changed_at DESC, update_id DESC) = 1
),
daily_rows AS (
    SELECT * FROM (SELECT * FROM report_dates, fund_contributions)
        ANTI JOIN daily_winners USING (report_date, contribution_code)
    UNION ALL BY NAME
    SELECT * FROM daily_winners WHERE NOT withdrawn
)
SELECT report_date, pooled_fund_id, count(*) AS row_count,
    coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid
FROM daily_rows
WHERE fiscal_year = 2026 AND pooled_fund_id IS NOT NULL
    AND regexp_full_match(donor_name, '[\s\v\x85\p{Z}]*United States[\s\v\x85\p{Z}]*')
GROUP BY ALL
