-- The figures of the windows that have closed, over the events that came while they were open.
-- uses: live_events_decode
WITH counted AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 90 SECOND AS closes_at
    FROM live_events_decode
    WINDOW earlier_batches AS (
        ORDER BY epoch(time_bucket(INTERVAL 3 HOUR, recibido_en)) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY closes_at <= max(event_time) OVER () AND coalesce(closes_at > max(event_time) OVER earlier_batches, true)
)
SELECT
    time_bucket(INTERVAL 30 SECOND, event_time) AS inicio_ventana,
    inicio_ventana + INTERVAL 30 SECOND AS fin_ventana,
    zona,
    count(DISTINCT id_camion) AS camiones_activos,
    round(sum(toneladas::VARCHAR::DECIMAL(30, 9)), 2)::DOUBLE AS toneladas_transportadas,
    round((trunc(sum(speed) * 1000)::HUGEINT // count(speed)) / 10) / 100 AS velocidad_promedio,
    round((trunc(sum(yard) * 1000)::HUGEINT // count(yard)) / 10) / 100 AS capacidad_patio_promedio,
    round((trunc(sum(trip) * 1000)::HUGEINT // count(trip)) / 10) / 100 AS tiempo_promedio_viaje,
    count(*) AS eventos_recibidos,
    count(*) FILTER (estado = 'RETRASADO' OR velocidad < 20) AS alertas_retraso
FROM (SELECT *, velocidad::VARCHAR::DECIMAL(30, 9) AS speed, capacidad_patio AS yard, tiempo_viaje_minutos AS trip
    FROM counted)
GROUP BY inicio_ventana, zona
