WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS texts (is_item, id, text)
),
passages AS (
    SELECT id AS item_id, size,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
               AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0)
),
windows AS (
    SELECT id, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
               AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM passages)) AS size FROM split)
    WHERE NOT is_item
),
hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM windows JOIN passages USING (passage)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
