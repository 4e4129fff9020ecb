-- Revenue and units per product.
-- uses: exact_sales
SELECT id_producto, round(sum(amount), 2)::DOUBLE AS ventas_totales, sum(cantidad)::BIGINT AS unidades_vendidas
FROM exact_sales
GROUP BY ALL
