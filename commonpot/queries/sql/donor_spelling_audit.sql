WITH spellings AS (
    SELECT donor_name, donor, regexp_replace(lower(donor), '[\t-\r\x{85}\p{Z}]+', ' ', 'g') AS form,
        count(*) AS contribution_rows, coalesce(sum(paid_amt), 0) AS paid
    FROM contributions
    WHERE donor_name IS NOT NULL
    GROUP BY donor_name, donor
),
usual AS (
    SELECT * FROM spellings
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY contribution_rows DESC, donor_name) = 1
)
SELECT s.donor_name, usual.donor_name AS usual_name, s.donor = usual.donor AS caught_by_strip,
    s.contribution_rows, s.paid
FROM spellings s JOIN usual ON s.form = usual.form AND s.donor_name <> usual.donor_name
