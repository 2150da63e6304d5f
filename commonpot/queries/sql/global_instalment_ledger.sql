WITH lists AS (
    SELECT contribution_id, contribution_year,
        unnest(['pledges', 'commitments', 'receipts', 'writeoffs']) AS list_name,
        unnest([pledges, commitments, receipts, [
            CASE WHEN e IS NOT NULL THEN
                {'entry_date': e.entry_date, 'currency': NULL::TEXT, 'amount_usd': e.amount_usd}
            END FOR e IN writeoffs
        ]]) AS entries
    FROM global_contributions
)
SELECT contribution_id, contribution_year, list_name, place::INT AS entry_no,
    entry.entry_date, entry.currency, entry.amount_usd,
    coalesce(list_sum([e.amount_usd FOR e IN entries[:place]]), 0) AS running_usd
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
WHERE entry IS NOT NULL
