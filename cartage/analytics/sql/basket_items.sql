-- The distinct products of each customer, day and store.
-- uses: silver_sales_clean
SELECT DISTINCT dense_rank() OVER (ORDER BY id_cliente, fecha, tienda) AS basket, id_producto
FROM silver_sales_clean
WHERE fecha IS NOT NULL AND tienda IS NOT NULL AND id_producto IS NOT NULL
