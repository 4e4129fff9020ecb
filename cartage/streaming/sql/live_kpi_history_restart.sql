-- After each three-hour block of arrivals, the figures over everything that has arrived.
-- uses: live_events_decode
WITH batches AS (
    SELECT row_number() OVER (ORDER BY block) - 1 AS batch_id, block + INTERVAL 3 HOUR AS block_end
    FROM (SELECT DISTINCT time_bucket(INTERVAL 3 HOUR, recibido_en) AS block FROM gps_mensajes)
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
    count(*) FILTER (estado = 'RETRASADO' OR velocidad < 20) AS alertas_retraso,
    batch_id
FROM (SELECT *, velocidad::VARCHAR::DECIMAL(30, 9) AS speed, capacidad_patio AS yard, tiempo_viaje_minutos AS trip
    FROM live_events_decode JOIN batches ON recibido_en < block_end)
GROUP BY batch_id, inicio_ventana, zona
