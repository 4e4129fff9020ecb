-- The number of raw rows that cleaning drops, by sale and reason.
-- uses: typed_sales
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_venta
        ORDER BY id_cliente DESC, id_producto DESC, cantidad DESC, precio_unitario DESC, descuento DESC,
            fecha DESC, canal DESC, tienda DESC, pais DESC, monto DESC
    ) AS place
    FROM typed_sales
)
SELECT
    id_venta,
    CASE
        WHEN place > 1 THEN 'duplicate'
        WHEN id_cliente IS NULL THEN 'no_customer'
        WHEN monto IS NULL THEN 'bad_amount'
        WHEN monto <= 0 THEN 'not_positive'
    END AS reason,
    count(*) AS n_rows
FROM placed
WHERE reason IS NOT NULL
GROUP BY ALL
