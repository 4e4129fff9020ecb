-- For every document, the smallest id that it reaches over pairs that share 85% of their three-word shingles.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 2], ' ')
                                  FOR place IN range(1, greatest(len(words) - 2, sign(len(words))) + 1)]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM members own JOIN members other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 85 * (own.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
