-- The customer mart after all deliveries.
-- uses: sales_upsert, customer_upsert
SELECT
    id_cliente,
    segmento,
    ciudad,
    round(sum(amount), 2)::DOUBLE AS total_compra,
    count(*) AS cantidad_compras,
    round((trunc(sum(amount) * 1000)::HUGEINT // count(amount)) / 10) / 100 AS ticket_promedio
FROM (SELECT *, monto::VARCHAR::DECIMAL(30, 9) AS amount FROM sales_upsert)
LEFT JOIN customer_upsert USING (id_cliente)
GROUP BY ALL
