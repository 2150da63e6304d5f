WITH split AS (
    SELECT doc_id, source, coalesce(text, '') <> '' AS has_text,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, has_text, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS position
          FROM split)
), boilerplate AS (
    SELECT content, true AS removed
    FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (removed IS NULL), '') AS text,
       count(*) FILTER (has_text) AS n_lines,
       count(removed) AS n_removed
FROM lines LEFT JOIN boilerplate USING (content)
GROUP BY doc_id
