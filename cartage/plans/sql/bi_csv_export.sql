-- The records of the four extracts, in the order of their files.
-- uses: gold_customer_value, gold_monthly_channel_sales, gold_product_sales, gold_fleet_summary
SELECT
    'gold_clientes' AS extract_name,
    row_number() OVER (ORDER BY total_compra DESC, id_cliente) AS record_no,
    id_cliente::VARCHAR AS row_key,
    total_compra AS amount
FROM gold_customer_value
UNION ALL
SELECT
    'gold_ventas_mensuales',
    row_number() OVER (ORDER BY anio NULLS FIRST, mes NULLS FIRST, canal NULLS FIRST),
    concat(anio, '|', mes, '|', canal),
    ventas_totales
FROM gold_monthly_channel_sales
UNION ALL
SELECT
    'gold_top_productos',
    row_number() OVER (ORDER BY ventas_totales DESC, id_producto NULLS FIRST),
    coalesce(id_producto::VARCHAR, ''),
    ventas_totales
FROM gold_product_sales
UNION ALL
SELECT
    'gold_gps_resumen',
    row_number() OVER (ORDER BY zona NULLS FIRST, estado NULLS FIRST),
    concat(zona, '|', estado),
    toneladas_transportadas
FROM gold_fleet_summary
