-- For each fix of a truck in trouble, the nearest other truck whose latest fix is recent and shows it running.
-- uses: located_events
WITH fixes AS (
    SELECT * FROM located_events
    WHERE id_camion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_camion, event_time ORDER BY particion, posicion) = 1
),
stands AS (
    SELECT *, least(
        lead(event_time) OVER (PARTITION BY id_camion ORDER BY event_time), event_time + INTERVAL 301 SECOND
    ) AS left_at
    FROM fixes
),
options AS (
    SELECT
        f.id_camion,
        f.event_time,
        s.id_camion AS relief_truck,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(s.lat - f.lat) / 2) ^ 2
            + cos(radians(f.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - f.lon) / 2) ^ 2
        ))) AS km,
        date_diff('second', s.event_time, f.event_time) AS age_seconds
    FROM fixes f
    JOIN stands s ON s.event_time <= f.event_time AND f.event_time < s.left_at AND s.id_camion <> f.id_camion
    WHERE s.estado = 'ACTIVO' AND f.estado <> 'ACTIVO'
    QUALIFY row_number() OVER (PARTITION BY f.id_camion, f.event_time ORDER BY km, relief_truck) = 1
)
SELECT id_camion, event_time, estado, relief_truck, km, age_seconds
FROM fixes
LEFT JOIN options USING (id_camion, event_time)
WHERE estado IN ('RETRASADO', 'MANTENIMIENTO')
