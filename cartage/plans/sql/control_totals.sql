-- The row count and control total of each table of the batch job.
-- uses: exact_sales, silver_telemetry_clean
-- uses: gold_customer_value, gold_monthly_channel_sales, gold_product_sales, gold_fleet_summary
SELECT 'bronze/ventas' AS table_name, count(*) AS n_rows, NULL::DOUBLE AS total FROM ventas
UNION ALL SELECT 'bronze/clientes', count(*), NULL FROM clientes
UNION ALL SELECT 'bronze/gps_camiones', count(*), NULL FROM gps_camiones
UNION ALL SELECT 'silver/ventas_enriquecidas', count(*), sum(amount) FROM exact_sales
UNION ALL SELECT 'silver/gps_camiones_limpio', count(*), sum(toneladas::DECIMAL(30, 6)) FROM silver_telemetry_clean
UNION ALL SELECT 'gold/clientes', count(*), sum(total_compra::DECIMAL(30, 2)) FROM gold_customer_value
UNION ALL SELECT 'gold/ventas_mensuales', count(*), sum(ventas_totales::DECIMAL(30, 2)) FROM gold_monthly_channel_sales
UNION ALL SELECT 'gold/top_productos', count(*), sum(ventas_totales::DECIMAL(30, 2)) FROM gold_product_sales
UNION ALL SELECT 'gold/gps_resumen', count(*), sum(toneladas_transportadas::DECIMAL(30, 2)) FROM gold_fleet_summary
