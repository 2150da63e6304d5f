WITH payments AS (
    SELECT pooled_fund_id, paid_date, sum(paid_amt) AS paid
    FROM donor_history
    WHERE paid_amt > 0 AND paid_date IS NOT NULL AND pooled_fund_id IS NOT NULL
    GROUP BY ALL
)
SELECT chf_project_code, p.pooled_fund_id, approval_date, paid_date AS last_paid_date,
    paid AS last_paid_amt, (approval_date::DATE - paid_date::DATE)::INT AS lag_days
FROM fund_projects p
ASOF LEFT JOIN payments m ON p.pooled_fund_id = m.pooled_fund_id AND approval_date >= paid_date
