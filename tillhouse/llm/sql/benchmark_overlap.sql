WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
            AS passage
    FROM split JOIN sizes ON size <= len(words) AND (NOT is_item OR size = least(len(words), 13))
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
