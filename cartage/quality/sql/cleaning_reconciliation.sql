-- Where the rows of each source go between bronze and silver.
-- uses: silver_sales_clean, silver_customers_clean, silver_telemetry_clean
WITH counts (source_table, raw_rows, different_rows, different_keys, kept) AS (
    SELECT
        'ventas',
        (SELECT count(*) FROM ventas),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM ventas)),
        (SELECT count(*) FROM (SELECT DISTINCT id_venta FROM ventas)),
        (SELECT count(*) FROM silver_sales_clean)
    UNION ALL
    SELECT
        'clientes',
        (SELECT count(*) FROM clientes),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM clientes)),
        (SELECT count(*) FROM (SELECT DISTINCT id_cliente FROM clientes)),
        (SELECT count(*) FROM silver_customers_clean)
    UNION ALL
    SELECT
        'gps_camiones',
        (SELECT count(*) FROM gps_camiones),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM gps_camiones)),
        (SELECT count(*) FROM (SELECT DISTINCT id_evento FROM gps_camiones)),
        (SELECT count(*) FROM silver_telemetry_clean)
)
SELECT
    source_table,
    raw_rows,
    raw_rows - different_rows AS exact_repeats,
    different_rows - different_keys AS key_repeats,
    different_keys - kept AS filtered,
    kept
FROM counts
