SELECT boundary_name, geometry_wkb, fund, paid, pledged
FROM boundaries
LEFT JOIN (
    FROM combined JOIN places ON name = fund WHERE fund NOT IN ('TOTAL', 'CERF')
) USING (boundary_name)
