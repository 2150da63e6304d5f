WITH listed AS (
    SELECT country, min(announcement_date) AS first_announced,
        CASE WHEN count(DISTINCT announcement) = 2 THEN 'retained'
            WHEN min(announcement) = 'second' THEN 'added' ELSE 'dropped' END AS change_kind
    FROM announcements
    WHERE announcement IN ('first', 'second')
    GROUP BY country
)
SELECT country, change_kind, first_announced,
    coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid,
    coalesce(sum(paid_amt) FILTER (paid_date >= first_announced), 0) AS paid_since,
    min(paid_date) FILTER (paid_date >= first_announced AND paid_amt > 0) AS first_paid_since
FROM listed
LEFT JOIN (FROM donor_rows JOIN places ON name = pooled_fund_name) USING (country)
GROUP BY ALL
