-- Each report of a delay with the truck's first report of normal running in the next ten minutes.
-- uses: live_events_decode
SELECT
    d.particion,
    d.posicion,
    d.id_camion,
    d.zona,
    d.event_time AS delayed_at,
    min(a.event_time) AS recovered_at,
    min(date_diff('second', d.event_time, a.event_time)) AS n_seconds
FROM live_events_decode d
JOIN live_events_decode a
    ON d.id_camion = a.id_camion AND a.event_time > d.event_time AND a.event_time <= d.event_time + INTERVAL 10 MINUTE
WHERE d.estado = 'RETRASADO' AND a.estado = 'ACTIVO'
GROUP BY ALL
