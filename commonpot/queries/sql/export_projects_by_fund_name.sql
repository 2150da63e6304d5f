SELECT fund AS pooled_fund_name, row_number() OVER (ORDER BY fund)::INT AS slice_no,
    left('CBPF_' || fund, 31) AS slice_label,
    count(p.pooled_fund_name) AS row_count, coalesce(sum(budget), 0) AS budget_total
FROM donor_funds LEFT JOIN year_projects p ON p.pooled_fund_name = fund
GROUP BY fund
