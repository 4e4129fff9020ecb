-- The difference between the customer mart before and after all deliveries.
-- uses: gold_customer_value, merged_customer_value
SELECT
    coalesce(n.id_cliente, o.id_cliente) AS id_cliente,
    CASE WHEN o.id_cliente IS NULL THEN 'insert' WHEN n.id_cliente IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    n.* EXCLUDE (id_cliente),
    o.total_compra AS old_total
FROM merged_customer_value n
FULL JOIN gold_customer_value o ON n.id_cliente = o.id_cliente
WHERE n.segmento IS DISTINCT FROM o.segmento
    OR n.ciudad IS DISTINCT FROM o.ciudad
    OR n.total_compra IS DISTINCT FROM o.total_compra
    OR n.cantidad_compras IS DISTINCT FROM o.cantidad_compras
