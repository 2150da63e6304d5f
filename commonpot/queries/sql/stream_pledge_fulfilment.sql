SELECT update_id, contribution_code, if(settled, 'settled', 'reopened') AS event_kind,
    changed_at, pledge_amt, paid_amt
FROM (
    SELECT *, (NOT withdrawn AND pledge_amt > 0 AND paid_amt >= pledge_amt) IS TRUE AS settled
    FROM versions
)
QUALIFY settled <> lag(settled, 1, false)
    OVER (PARTITION BY contribution_code ORDER BY changed_at, update_id)
