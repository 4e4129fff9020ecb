-- Each day's sales beside its readings.
-- uses: exact_sales, silver_telemetry_clean
SELECT
    fecha,
    count(amount) AS n_sales,
    sum(amount)::DOUBLE AS revenue,
    count(id_camion) AS n_readings,
    count(DISTINCT id_camion) AS trucks,
    count(*) FILTER (estado = 'RETRASADO' OR velocidad < 20) AS alerts,
    sum(toneladas::VARCHAR::DECIMAL(30, 9))::DOUBLE AS tonnes
FROM (SELECT * FROM exact_sales UNION ALL BY NAME SELECT *, fecha_hora::DATE AS fecha FROM silver_telemetry_clean)
WHERE fecha IS NOT NULL
GROUP BY fecha
