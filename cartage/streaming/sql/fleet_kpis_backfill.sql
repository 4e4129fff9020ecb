-- The fleet's figures over live events and stored readings together.
-- uses: live_events_decode, silver_telemetry_clean
WITH reports AS (
    SELECT * FROM live_events_decode
    UNION ALL BY NAME
    SELECT *, fecha_hora AS event_time FROM silver_telemetry_clean WHERE fecha_hora IS NOT NULL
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
    FROM reports)
GROUP BY inicio_ventana, zona
