SELECT changed_at::DATE AS change_date, pooled_fund_id, count(*) AS update_count,
    count(*) FILTER (withdrawn) AS withdrawn_count,
    count(*) FILTER (received_at - changed_at > INTERVAL 24 HOURS) AS late_count,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM contribution_updates)
WHERE changed_at IS NOT NULL AND pooled_fund_id IS NOT NULL
GROUP BY ALL
