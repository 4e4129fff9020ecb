-- Live speeds per five minutes and zone, against the stored mean for that zone and hour of the day.
-- uses: live_events_decode, silver_telemetry_clean
WITH usual AS (
    SELECT zona, hour(fecha_hora) AS hour_of_day, avg(velocidad::VARCHAR::DECIMAL(30, 9))::DOUBLE AS usual_speed
    FROM silver_telemetry_clean
    GROUP BY ALL
)
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS inicio_ventana,
    e.zona,
    count(*) AS n_events,
    avg(velocidad) AS mean_speed,
    usual_speed,
    count(*) FILTER (velocidad < usual_speed / 2) AS n_slow
FROM live_events_decode e
LEFT JOIN usual u ON e.zona = u.zona AND hour(event_time) = hour_of_day
GROUP BY ALL
