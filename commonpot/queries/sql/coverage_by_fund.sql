SELECT mechanism, fund, country, pledged, paid, pledged - paid AS outstanding, records,
    in_first, in_second,
    CASE WHEN in_first AND in_second THEN 'Dec MOU + May Notice' WHEN in_first THEN 'Dec MOU only'
        WHEN in_second THEN 'May Notice only' ELSE 'Not announced' END AS coverage,
    row_number() OVER (ORDER BY paid DESC, fund, mechanism)::INT AS row_no
FROM (
    SELECT 'CBPF' AS mechanism, * FROM donor_funds UNION ALL SELECT 'CERF', * FROM global_fund_row
)
