WITH lines AS (
    SELECT row_number() OVER (ORDER BY paid DESC, fund) AS row_no, fund, pledged, paid, records
    FROM donor_funds
    UNION ALL
    SELECT count(*) + 1, 'TOTAL',
        coalesce(sum(pledged), 0), coalesce(sum(paid), 0), coalesce(sum(records), 0)
    FROM donor_funds
),
percents AS (
    SELECT *, abs(paid * 10000)::HUGEINT AS above, nullif(abs(pledged * 100), 0)::HUGEINT AS below,
        (2 * above + below) // (2 * below) AS half_up,
        half_up - ((2 * above + below) % (2 * below) = 0 AND half_up % 2 = 1)::INT AS half_even
    FROM lines
)
SELECT row_no::INT AS row_no, fund AS pooled_fund_name, pledged AS pledge_amt, paid AS paid_amt,
    records::BIGINT AS contribution_records, paid::DOUBLE / nullif(pledged, 0) AS paid_pct,
    (half_even * sign(paid) * sign(pledged)) || '%' AS paid_pct_label
FROM percents
