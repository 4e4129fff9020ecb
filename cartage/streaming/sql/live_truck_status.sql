-- Each truck's newest event, with its numbers of events and alerts.
-- uses: live_events_decode
SELECT
    id_camion,
    event_time,
    lat,
    lon,
    zona,
    estado,
    velocidad,
    toneladas,
    count(*) OVER truck AS n_events,
    count(*) FILTER (estado = 'RETRASADO' OR velocidad < 20) OVER truck AS alerts
FROM live_events_decode
WHERE id_camion IS NOT NULL
WINDOW truck AS (PARTITION BY id_camion)
QUALIFY row_number() OVER (truck ORDER BY event_time DESC, particion DESC, posicion DESC) = 1
