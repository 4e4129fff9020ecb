-- The customer mart after all deliveries, and whether each row differs from that before them.
-- uses: gold_customer_value, merged_customer_value
SELECT n.*, (n.segmento, n.ciudad, n.total_compra, n.cantidad_compras)
    IS DISTINCT FROM (o.segmento, o.ciudad, o.total_compra, o.cantidad_compras) AS changed
FROM merged_customer_value n
LEFT JOIN gold_customer_value o USING (id_cliente)
