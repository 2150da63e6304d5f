SELECT name AS pooled_fund_name, country, base_country, choropleth_name, boundary_name,
    regexp_matches(name, 'RhPF|ESAHF|AP-RHPF') AS is_regional,
    left(regexp_replace('CBPF_' || name, '[\[\]:*?/\\]', '', 'g'), 31) AS slice_label,
    (SELECT count(*) FROM fund_contributions c WHERE c.pooled_fund_name = name)
        AS contribution_rows,
    (SELECT count(*) FROM fund_projects p WHERE p.pooled_fund_name = name) AS project_rows
FROM places
WHERE name IN (
    SELECT c.pooled_fund_name FROM fund_contributions c
    UNION SELECT p.pooled_fund_name FROM fund_projects p
)
