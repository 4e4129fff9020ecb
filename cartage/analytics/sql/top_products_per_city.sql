-- The five best-selling products of each customer city and segment.
-- uses: exact_sales, silver_customers_clean
SELECT
    ciudad,
    segmento,
    row_number() OVER (PARTITION BY ciudad, segmento ORDER BY sum(amount) DESC, id_producto)::INT AS rank_no,
    id_producto,
    sum(amount)::DOUBLE AS revenue,
    sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY ciudad, segmento)::DOUBLE AS revenue_share
FROM exact_sales
LEFT JOIN silver_customers_clean USING (id_cliente)
WHERE id_producto IS NOT NULL
GROUP BY ciudad, segmento, id_producto
QUALIFY rank_no <= 5
