-- Spend per buyer. A mean is rounded in whole numbers, because dividing decimals would give a double.
-- uses: exact_sales, silver_customers_clean
SELECT
    id_cliente,
    segmento,
    ciudad,
    round(sum(amount), 2)::DOUBLE AS total_compra,
    count(*) AS cantidad_compras,
    round((trunc(sum(amount) * 1000)::HUGEINT // count(amount)) / 10) / 100 AS ticket_promedio
FROM exact_sales
LEFT JOIN silver_customers_clean USING (id_cliente)
GROUP BY ALL
