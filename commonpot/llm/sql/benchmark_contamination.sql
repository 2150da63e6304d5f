WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + width], ' ')
                   FOR n IN range(len(words) - width + 1)]) AS run
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id,
           unnest(range(found.start, found.start + found.width)) AS position
    FROM runs found JOIN runs item USING (run)
    WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
