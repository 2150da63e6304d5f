WITH lists AS (
    SELECT contribution_year,
        unnest(['pledges', 'commitments', 'receipts', 'writeoffs']) AS list_name,
        unnest([
            [e.amount_usd FOR e IN pledges], [e.amount_usd FOR e IN commitments],
            [e.amount_usd FOR e IN receipts], [e.amount_usd FOR e IN writeoffs]
        ]) AS amounts
    FROM global_contributions
    WHERE contribution_year IS NOT NULL
)
SELECT contribution_year, list_name,
    count(*) FILTER (list_count(amounts) > 0) AS records_with_amount,
    count(*) FILTER (list_count(amounts) > 1) AS records_with_several,
    coalesce(sum(list_any_value(amounts)), 0) AS first_total,
    coalesce(sum(list_sum(amounts)), 0) AS full_total,
    full_total - first_total AS overlooked
FROM lists
GROUP BY contribution_year, list_name
