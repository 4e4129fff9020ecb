-- Traffic, alerts, maintenance and speed per map cell.
-- uses: located_events
SELECT
    cell_y,
    cell_x,
    count(*) AS n_events,
    count(DISTINCT id_camion) AS trucks,
    count(*) FILTER (estado = 'RETRASADO' OR velocidad < 20) AS alerts,
    count(*) FILTER (estado = 'MANTENIMIENTO') AS n_maintenance,
    avg(velocidad) AS mean_speed
FROM located_events
GROUP BY ALL
