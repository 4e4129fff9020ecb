-- For every page, the digest of its payload, and whether it is the first page with that payload or revisits that one.
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digits FROM pages
), grouped AS (
    SELECT *, CAST(CAST(unhex(hex_digits) AS BIT) AS VARCHAR) AS bits,
           min(page_id) OVER (PARTITION BY hex_digits) AS first_page
    FROM hashed
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || bits[place:place + 4] AS INT) + 1]
                        FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = first_page, 'response', 'revisit') AS record_type, nullif(first_page, page_id) AS refers_to
FROM grouped
