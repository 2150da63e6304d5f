SELECT contribution_code, row_number() OVER in_order::INT AS version_no, update_id,
    withdrawn, pooled_fund_id, pledge_amt, paid_amt,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM (
    SELECT * FROM versions
    QUALIFY (withdrawn, pooled_fund_id, pledge_amt, paid_amt) IS DISTINCT FROM
        lag((withdrawn, pooled_fund_id, pledge_amt, paid_amt))
            OVER (PARTITION BY contribution_code ORDER BY changed_at, update_id)
)
WINDOW in_order AS (PARTITION BY contribution_code ORDER BY changed_at, update_id)
