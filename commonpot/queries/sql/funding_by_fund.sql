SELECT *, row_number() OVER (ORDER BY paid_amt DESC, pooled_fund_id, fund)::INT AS row_no
FROM (
    SELECT 'CBPF' AS mechanism, pooled_fund_id, pooled_fund_name AS fund,
        coalesce(sum(pledge_amt), 0) AS pledge_amt, coalesce(sum(paid_amt), 0) AS paid_amt,
        count(contribution_code) AS contribution_rows
    FROM donor_rows
    WHERE pooled_fund_id IS NOT NULL AND pooled_fund_name IS NOT NULL
    GROUP BY ALL
)
