SELECT choropleth_name AS country, fund, pledged, paid, outstanding, records
FROM combined JOIN places ON name = fund
WHERE fund NOT IN ('TOTAL', 'CERF')
