-- Trucks, load, speed and yard capacity by zone and state.
-- uses: silver_telemetry_clean
SELECT
    zona,
    estado,
    count(DISTINCT id_camion) AS camiones,
    round(sum(toneladas::VARCHAR::DECIMAL(30, 9)), 2)::DOUBLE AS toneladas_transportadas,
    round((trunc(sum(speed) * 1000)::HUGEINT // count(speed)) / 10) / 100 AS velocidad_promedio,
    round((trunc(sum(yard) * 1000)::HUGEINT // count(yard)) / 10) / 100 AS capacidad_patio_promedio
FROM (SELECT *, velocidad::VARCHAR::DECIMAL(30, 9) AS speed, capacidad_patio AS yard FROM silver_telemetry_clean)
GROUP BY ALL
