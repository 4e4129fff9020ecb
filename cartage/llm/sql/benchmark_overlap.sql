-- For every document, its words that lie in a window of the benchmark, and the items that these windows belong to.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM places WHERE is_item AND place <= greatest(len(words) - 9, 1)
), document_windows AS (
    SELECT id, place, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM places JOIN (SELECT DISTINCT width FROM item_windows) ON place + width - 1 <= len(words)
    WHERE NOT is_item
), hit_words AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
