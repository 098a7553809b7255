WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id::VARCHAR AS item_id, least(10, len(words)) AS width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split
    WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM split WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
