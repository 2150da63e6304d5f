WITH lines AS (
    SELECT row_no, fund, [pledged, paid, outstanding] AS amounts, records,
        if(in_first, '✓', '✗') AS in_first, if(in_second, '✓', '✗') AS in_second
    FROM combined
    UNION ALL
    SELECT (count(*) + 1)::INT, 'TOTAL', [sum(pledged), sum(paid), sum(outstanding)],
        sum(records)::BIGINT, '', ''
    FROM combined
),
printed AS (
    SELECT *,
        [if(abs(a) % 2 = 0.5, trunc(a), round(a))::HUGEINT FOR a IN amounts] AS whole,
        [if(w < 0, '-$', '$') || format('{:,}', abs(w)) FOR w IN whole] AS texts
    FROM lines
)
SELECT row_no, fund, texts[1] AS pledged, texts[2] AS paid, texts[3] AS outstanding,
    format('{:,}', records) AS records, in_first, in_second
FROM printed
