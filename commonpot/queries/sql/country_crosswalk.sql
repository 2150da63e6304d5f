WITH money AS (
    SELECT country, array_to_string(list_sort(list_distinct(list(name))), '; ') AS fund_names,
        sum(pledge_amt) AS pledged, sum(paid_amt) AS paid, count(contribution_code) AS codes
    FROM donor_rows JOIN places ON name = pooled_fund_name
    WHERE pooled_fund_id IS NOT NULL
    GROUP BY country
),
approved AS (
    SELECT country, count(chf_project_code) AS projects, sum(budget) AS budget
    FROM linked_by_id JOIN places ON name IS NOT DISTINCT FROM pooled_fund_name
    GROUP BY country
),
announced AS (
    SELECT DISTINCT country,
        country IN (FROM first_list) AS in_first, country IN (FROM second_list) AS in_second
    FROM announcements
)
SELECT *, row_number() OVER (ORDER BY appears DESC, paid DESC, country)::INT AS row_no
FROM (
    SELECT country, in_first, in_second, fund_names,
        coalesce(pledged, 0) AS pledged, coalesce(paid, 0) AS paid,
        coalesce(codes, 0) AS contribution_rows, coalesce(projects, 0) AS project_count,
        coalesce(budget, 0) AS project_budget, coalesce(money.pledged > 0, false) AS appears
    FROM announced FULL JOIN money USING (country) LEFT JOIN approved USING (country)
)
