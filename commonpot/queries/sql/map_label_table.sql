WITH matched AS (
    SELECT boundary_name, fund, paid, pledged, max(paid) OVER () AS scale_max
    FROM combined JOIN places ON name = fund JOIN boundaries USING (boundary_name)
    WHERE fund NOT IN ('TOTAL', 'CERF')
),
scaled AS (
    SELECT *, [
        sign(a) * (floor(abs(a) + 500000)::HUGEINT // 1000000 - (abs(a) % 2000000 = 500000)::INT)
        FOR a IN [paid, pledged, scale_max]
    ] AS millions
    FROM matched
)
SELECT boundary_name, fund, paid, pledged,
    concat_ws(chr(10), fund, '$' || millions[1] || 'M paid', '$' || millions[2] || 'M pledged')
        AS label_text,
    scale_max, format('${:,}M', millions[3]) AS scale_label
FROM scaled
