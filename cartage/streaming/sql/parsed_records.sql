-- Every topic record with its payload, if that is a JSON object, and its event time, if that is valid.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(valor) AND regexp_matches(valor, '^\s*\{') THEN valor::JSON END AS object
    FROM gps_mensajes
)
SELECT *, try_cast(
    regexp_extract(object ->> 'timestamp', '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP
) AS event_time
FROM objects
