-- Terms that the other files use, for the default donor and year. The pattern
-- [\t-\r\x{85}\p{Z}] is Unicode white space.
WITH
contributions AS (
    SELECT *,
        regexp_replace(donor_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS donor
    FROM fund_contributions
),
donor_history AS (SELECT * FROM contributions WHERE donor = 'United States'),
donor_rows AS (SELECT * FROM donor_history WHERE fiscal_year = 2026),
year_projects AS (SELECT * FROM fund_projects WHERE allocation_year = 2026),
linked_by_id AS (
    SELECT * FROM year_projects WHERE pooled_fund_id IN (SELECT pooled_fund_id FROM donor_rows)
),
linked_by_name AS (
    SELECT * FROM year_projects WHERE pooled_fund_name IN (SELECT pooled_fund_name FROM donor_rows)
),
place_spellings AS (
    SELECT name,
        regexp_replace(name, '[\t-\r\x{85}\p{Z}]*\([^)\n]*\)', '', 'g') AS bare,
        regexp_replace(bare, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS tidy,
        regexp_replace(
            split_part(name, '(', 1), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ) AS head
    FROM (
        SELECT pooled_fund_name AS name FROM fund_contributions
        UNION SELECT pooled_fund_name FROM fund_projects
        UNION SELECT country_name FROM global_projects
        UNION SELECT country FROM announcements
    )
),
places AS (
    SELECT s.name,
        coalesce(c.canonical, s.tidy, '') AS country,
        coalesce(h.canonical, s.head) AS base_country,
        coalesce(m.canonical, s.bare) AS choropleth_name,
        coalesce(b.canonical, s.bare) AS boundary_name
    FROM place_spellings s
    LEFT JOIN name_aliases c ON c.alias_kind = 'country' AND c.alias_name = s.tidy
    LEFT JOIN name_aliases h ON h.alias_kind = 'country' AND h.alias_name = s.head
    LEFT JOIN name_aliases m ON m.alias_kind = 'choropleth' AND m.alias_name = s.bare
    LEFT JOIN name_aliases b ON b.alias_kind = 'boundary' AND b.alias_name = s.bare
),
first_list AS (SELECT DISTINCT country FROM announcements WHERE announcement = 'first'),
second_list AS (SELECT DISTINCT country FROM announcements WHERE announcement = 'second'),
global_flat AS (
    SELECT contribution_id, contribution_code, donor, contribution_year,
        regexp_replace(donor, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS tidy_donor,
        list_any_value([e.entry_date FOR e IN pledges]) AS pledge_date,
        list_any_value([e.amount_usd FOR e IN pledges]) AS pledged,
        list_any_value([e.amount_usd FOR e IN commitments]) AS commitment,
        list_any_value([e.entry_date FOR e IN receipts]) AS received_date,
        list_any_value([e.currency FOR e IN receipts]) AS received_currency,
        list_any_value([e.amount_usd FOR e IN receipts]) AS received,
        list_any_value([e.amount_usd FOR e IN writeoffs]) AS written_off,
        coalesce(pledged, 0) - coalesce(received, 0) - coalesce(written_off, 0) AS outstanding
    FROM global_contributions
),
global_donor_rows AS (
    SELECT * FROM global_flat
    WHERE contribution_year = 2026 AND tidy_donor = 'United States of America'
),
donor_funds AS (
    SELECT pooled_fund_name AS fund, base_country AS country,
        coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid,
        count(contribution_code) AS records,
        base_country IN (FROM first_list) AS in_first,
        base_country IN (FROM second_list) AS in_second
    FROM donor_rows JOIN places ON name = pooled_fund_name
    GROUP BY pooled_fund_name, base_country
),
global_fund_row AS (
    SELECT 'CERF' AS fund, 'Global' AS country,
        coalesce(sum(pledged), 0) AS pledged, coalesce(sum(received), 0) AS paid,
        count(contribution_code) AS records, true AS in_first, true AS in_second
    FROM global_donor_rows
),
combined AS (
    SELECT row_number() OVER (ORDER BY paid DESC, pledged DESC, fund)::INT AS row_no,
        fund, pledged, paid, pledged - paid AS outstanding, records, in_first, in_second
    FROM (
        FROM donor_funds
        UNION ALL FROM global_fund_row
        UNION ALL
        SELECT country, country, 0, 0, 0, country IN (FROM first_list), true FROM second_list
        WHERE country <> 'CERF' AND country NOT IN (SELECT country FROM donor_funds)
    )
),
approval_keys AS (
    SELECT *, 'country' AS summary_name, country_name AS group_name, '' AS short_name
    FROM global_projects
    UNION ALL SELECT *, 'agency', agency_name, agency_short_name FROM global_projects
    UNION ALL SELECT *, 'sector', project_sector_name, '' FROM global_projects
    UNION ALL SELECT *, 'window', window_full_name, '' FROM global_projects
),
versions AS (
    SELECT DISTINCT * FROM contribution_updates
    WHERE contribution_code IS NOT NULL AND changed_at IS NOT NULL
),
winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY contribution_code ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS update_id FROM fund_contributions c
    WHERE NOT EXISTS (FROM winners w WHERE w.contribution_code = c.contribution_code)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at, withdrawn) FROM winners WHERE NOT withdrawn
)
