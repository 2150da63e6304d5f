WITH money AS (
    SELECT country, array_to_string(list_sort(list_distinct(list(name))), '; ') AS fund_names,
        sum(pledge_amt) AS pledged, sum(paid_amt) AS paid, count(contribution_code) AS codes
    FROM donor_rows JOIN places ON name = pooled_fund_name
    GROUP BY country
),
approved AS (
    SELECT country, count(chf_project_code) AS projects, sum(budget) AS budget
    FROM year_projects p JOIN places ON name IS NOT DISTINCT FROM p.pooled_fund_name
    WHERE EXISTS (
        FROM donor_rows d WHERE d.pooled_fund_name IS NOT DISTINCT FROM p.pooled_fund_name
    )
    GROUP BY country
),
lines AS (
    SELECT c.country,
        if(c.country IN (FROM first_list), '✓', '') AS in_first,
        if(c.country IN (FROM second_list), '✓', '') AS in_second,
        if(fund_names IS NOT NULL, '✓', '') AS in_feed,
        coalesce(pledged, 0) AS pledged, coalesce(paid, 0) AS paid,
        coalesce(codes, 0) AS contribution_rows, fund_names,
        coalesce(projects, 0) AS project_count, coalesce(budget, 0) AS project_budget,
        coalesce((
            SELECT arg_max(note, rule_id) FROM note_rules
            WHERE (match_on = 'country' AND match_text = c.country)
                OR (match_on = 'fund_names' AND contains(fund_names, match_text))
        ), '') AS notes
    FROM (SELECT country FROM announcements UNION SELECT country FROM money) c
    LEFT JOIN money USING (country)
    LEFT JOIN approved USING (country)
)
SELECT row_number() OVER (ORDER BY in_feed DESC, paid DESC, country)::INT AS row_no, * FROM lines
UNION ALL
SELECT (count(*) + 1)::INT, 'TOTAL',
    count(*) FILTER (in_first = '✓') || ' countries',
    count(*) FILTER (in_second = '✓') || ' countries',
    count(*) FILTER (in_feed = '✓') || ' funds',
    coalesce(sum(pledged), 0), coalesce(sum(paid), 0), coalesce(sum(contribution_rows), 0)::BIGINT,
    '', coalesce(sum(project_count), 0)::BIGINT, coalesce(sum(project_budget), 0), ''
FROM lines
