-- Revenue by month and channel.
-- uses: exact_sales
SELECT
    year(fecha)::INT AS anio,
    month(fecha)::INT AS mes,
    canal,
    round(sum(amount), 2)::DOUBLE AS ventas_totales,
    count(*) AS transacciones,
    round((trunc(sum(amount) * 1000)::HUGEINT // count(amount)) / 10) / 100 AS ticket_promedio
FROM exact_sales
GROUP BY ALL
