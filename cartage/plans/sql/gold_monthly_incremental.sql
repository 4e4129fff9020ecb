-- The monthly mart rebuilt from scratch after all deliveries, with the rows flagged that are not as before.
-- uses: sales_upsert, gold_monthly_channel_sales
WITH rebuilt AS (
    SELECT
        year(fecha)::INT AS anio,
        month(fecha)::INT AS mes,
        canal,
        round(sum(amount), 2)::DOUBLE AS ventas_totales,
        count(*) AS transacciones,
        round((trunc(sum(amount) * 1000)::HUGEINT // count(amount)) / 10) / 100 AS ticket_promedio
    FROM (SELECT *, monto::VARCHAR::DECIMAL(30, 9) AS amount FROM sales_upsert)
    GROUP BY ALL
)
SELECT *, true AS changed FROM (FROM rebuilt EXCEPT FROM gold_monthly_channel_sales)
UNION ALL
SELECT *, false FROM (FROM rebuilt INTERSECT FROM gold_monthly_channel_sales)
