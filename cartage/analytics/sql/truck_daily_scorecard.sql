-- Each truck's day, ranked by alerts within the fleet.
-- uses: silver_telemetry_clean
SELECT
    id_camion,
    fecha_hora::DATE AS fecha,
    count(*) AS n_readings,
    count(DISTINCT zona) AS n_zones,
    median(velocidad) AS median_speed,
    avg(toneladas) AS mean_tonnes,
    count(*) FILTER (estado = 'RETRASADO' OR velocidad < 20) AS alerts,
    rank() OVER (PARTITION BY fecha ORDER BY alerts DESC) AS alert_rank
FROM silver_telemetry_clean
WHERE fecha_hora IS NOT NULL
GROUP BY id_camion, fecha
