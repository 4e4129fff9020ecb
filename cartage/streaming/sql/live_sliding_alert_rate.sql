-- Each zone's alerts over five minutes, starting at every whole minute.
-- uses: live_events_decode
SELECT
    date_trunc('minute', event_time) - to_minutes(minutes_back) AS inicio_ventana,
    inicio_ventana + INTERVAL 5 MINUTE AS fin_ventana,
    zona,
    count(*) AS n_events,
    count(*) FILTER (estado = 'RETRASADO' OR velocidad < 20) AS alerts,
    alerts / n_events AS alert_share,
    avg(velocidad) AS mean_speed
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM live_events_decode)
GROUP BY inicio_ventana, zona
