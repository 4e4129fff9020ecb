-- The moves of trucks from one zone to another.
-- uses: silver_telemetry_clean
WITH steps AS (
    SELECT
        id_camion,
        lag(zona) OVER in_order AS from_zone,
        zona AS to_zone,
        date_diff('second', lag(fecha_hora) OVER in_order, fecha_hora) AS n_seconds,
        lag(toneladas) OVER in_order AS carried
    FROM silver_telemetry_clean
    WHERE fecha_hora IS NOT NULL AND zona IS NOT NULL
    WINDOW in_order AS (PARTITION BY id_camion ORDER BY fecha_hora, zona, toneladas NULLS FIRST)
)
SELECT
    from_zone,
    to_zone,
    count(*) AS n_moves,
    count(DISTINCT id_camion) AS trucks,
    avg(n_seconds) AS mean_seconds,
    sum(carried::VARCHAR::DECIMAL(30, 9))::DOUBLE AS tonnes
FROM steps
WHERE from_zone <> to_zone AND n_seconds <= 3600
GROUP BY ALL
