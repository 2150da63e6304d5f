SELECT contribution_code, donor_name, fiscal_year, pooled_fund_id, pledge_amt, paid_amt,
    concat_ws(',',
        CASE WHEN contribution_code IS NULL OR donor_name IS NULL OR fiscal_year IS NULL
            OR pooled_fund_id IS NULL OR pooled_fund_name IS NULL THEN 'missing_key' END,
        CASE WHEN count(contribution_code) OVER (PARTITION BY contribution_code) > 1
            THEN 'repeated_code' END,
        CASE WHEN least(pledge_amt, paid_amt) < 0 THEN 'negative_amount' END,
        CASE WHEN paid_amt > pledge_amt THEN 'overpaid' END,
        CASE WHEN paid_date < pledge_date THEN 'paid_before_pledge' END
    ) AS reasons
FROM fund_contributions
QUALIFY reasons <> ''
