SELECT pooled_fund_id, row_number() OVER (ORDER BY pooled_fund_id)::INT AS slice_no,
    left(regexp_replace(
        'CBPF_' || coalesce(min(pooled_fund_name), pooled_fund_id::TEXT), '[\[\]:*?/\\]', '', 'g'
    ), 31) AS slice_label,
    count(*) AS row_count, coalesce(sum(budget), 0) AS budget_total
FROM linked_by_id
GROUP BY pooled_fund_id
