WITH supporters AS (
    SELECT pooled_fund_id, donor, list(DISTINCT fiscal_year) AS active
    FROM contributions
    WHERE donor IS NOT NULL AND pooled_fund_id IS NOT NULL AND fiscal_year IS NOT NULL
        AND source_fund_id IS NULL AND pledge_amt > 0
    GROUP BY ALL
),
standings AS (
    SELECT pooled_fund_id, fiscal_year, list_contains(active, fiscal_year) AS gives,
        list_contains(active, fiscal_year - 1) AS gave, list_min(active) = fiscal_year AS is_new
    FROM (
        SELECT *, unnest(list_distinct(active || [y + 1 FOR y IN active])) AS fiscal_year
        FROM supporters
    )
)
SELECT pooled_fund_id, fiscal_year,
    count(*) FILTER (gives AND gave) AS retained,
    count(*) FILTER (is_new) AS first_time,
    count(*) FILTER (gives AND NOT gave AND NOT is_new) AS regained,
    count(*) FILTER (gave AND NOT gives) AS lapsed
FROM standings
WHERE fiscal_year <= (SELECT max(list_max(active)) FROM supporters)
GROUP BY ALL
