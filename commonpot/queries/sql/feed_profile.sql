WITH filled AS (
    SELECT 'fund_projects' AS table_name, count(*) AS row_count,
        to_json(struct_pack(UNPACK(count(COLUMNS(*))))) AS counts
    FROM fund_projects
    UNION ALL
    SELECT 'fund_contributions', count(*), to_json(struct_pack(UNPACK(count(COLUMNS(*)))))
    FROM fund_contributions
)
SELECT table_name, column_name, ordinal_position::INT AS column_no, row_count,
    count(*) OVER (PARTITION BY table_name)::INT AS column_count,
    row_count - (counts ->> column_name)::BIGINT AS null_count
FROM filled JOIN information_schema.columns USING (table_name)
