-- The greatest typed row of each sale, if it has a customer and a positive amount.
-- uses: typed_sales
SELECT * FROM (
    SELECT * FROM typed_sales
    QUALIFY row_number() OVER (
        PARTITION BY id_venta
        ORDER BY id_cliente DESC, id_producto DESC, cantidad DESC, precio_unitario DESC, descuento DESC,
            fecha DESC, canal DESC, tienda DESC, pais DESC, monto DESC
    ) = 1
)
WHERE id_cliente IS NOT NULL AND monto > 0
