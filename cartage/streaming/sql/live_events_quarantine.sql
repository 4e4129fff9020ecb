-- The records that are no events, and why.
-- uses: parsed_records
SELECT
    particion,
    posicion,
    recibido_en,
    valor,
    CASE
        WHEN valor IS NULL OR trim(valor, ' ') = '' THEN 'empty'
        WHEN object IS NULL THEN 'not_object'
        WHEN (object ->> 'timestamp') IS NULL THEN 'no_time'
        ELSE 'bad_time'
    END AS reason
FROM parsed_records
WHERE event_time IS NULL
