-- The facts after two loads. Members are numbered by the load that first had them, and then in their own order.
-- uses: silver_sales_clean, silver_customers_clean, sales_upsert, customer_upsert
WITH sales AS (
    SELECT 1 AS load_no, * FROM silver_sales_clean UNION ALL BY NAME SELECT 2 AS load_no, * FROM sales_upsert
),
people AS (
    SELECT load_no, id_cliente FROM sales
    UNION ALL SELECT 1, id_cliente FROM silver_customers_clean
    UNION ALL SELECT 2, id_cliente FROM customer_upsert
),
customers AS (
    SELECT id_cliente, row_number() OVER (ORDER BY min(load_no), id_cliente NULLS FIRST) AS customer_key
    FROM people GROUP BY id_cliente
),
products AS (
    SELECT id_producto, row_number() OVER (ORDER BY min(load_no), id_producto NULLS FIRST) AS product_key
    FROM sales GROUP BY id_producto
),
stores AS (
    SELECT pais, tienda, row_number() OVER (ORDER BY min(load_no), pais NULLS FIRST, tienda NULLS FIRST) AS store_key
    FROM sales GROUP BY pais, tienda
),
channels AS (
    SELECT canal, row_number() OVER (ORDER BY min(load_no), canal NULLS FIRST) AS channel_key FROM sales GROUP BY canal
)
SELECT
    id_venta,
    customer_key,
    product_key,
    store_key,
    channel_key,
    coalesce(strftime(fecha, '%Y%m%d')::INT, 0) AS date_key,
    cantidad,
    monto
FROM sales_upsert s
JOIN customers USING (id_cliente)
JOIN products p ON s.id_producto IS NOT DISTINCT FROM p.id_producto
JOIN stores t ON s.pais IS NOT DISTINCT FROM t.pais AND s.tienda IS NOT DISTINCT FROM t.tienda
JOIN channels c ON s.canal IS NOT DISTINCT FROM c.canal
