-- Each zone's yard capacity by the hour; an hour is served by the freshest of the 25 hours up to it.
-- uses: silver_telemetry_clean
WITH measured AS (
    SELECT
        zona,
        date_trunc('hour', fecha_hora) AS measured_at,
        count(*) AS n,
        avg(capacidad_patio) AS capacity,
        max(measured_at) OVER (PARTITION BY zona) AS last_hour
    FROM silver_telemetry_clean
    WHERE fecha_hora IS NOT NULL AND capacidad_patio IS NOT NULL
    GROUP BY zona, measured_at
)
SELECT
    zona,
    measured_at + to_hours(hours_stale) AS hour_start,
    if(hours_stale = 0, n, 0) AS n_readings,
    capacity,
    hours_stale
FROM (SELECT *, unnest(range(25))::INT AS hours_stale FROM measured)
WHERE hour_start <= last_hour
QUALIFY hours_stale = min(hours_stale) OVER (PARTITION BY zona, hour_start)
