-- Each fix of a truck, measured against the one before.
-- uses: located_events
WITH fixes AS (
    SELECT * FROM located_events
    WHERE id_camion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_camion, event_time ORDER BY particion, posicion) = 1
),
paired AS (
    SELECT *, lag(event_time) OVER track AS time0, lag(lat) OVER track AS lat0, lag(lon) OVER track AS lon0
    FROM fixes
    WINDOW track AS (PARTITION BY id_camion ORDER BY event_time)
)
SELECT
    id_camion,
    event_time,
    lat,
    lon,
    date_diff('second', time0, event_time) AS n_seconds,
    2 * 6371 * asin(sqrt(
        sin(radians(lat - lat0) / 2) ^ 2 + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ^ 2
    )) AS km,
    coalesce(km / n_seconds * 3600 > 150, false) AS jump
FROM paired
