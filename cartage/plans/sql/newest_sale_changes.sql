-- The newest well-formed delivered line of each sale, typed.
-- uses: bronze_sales_csv
WITH typed AS (
    SELECT
        try_cast(regexp_extract(id_venta, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS id_venta,
        try_cast(regexp_extract(id_cliente, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS id_cliente,
        try_cast(regexp_extract(id_producto, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS id_producto,
        try_cast(regexp_extract(cantidad, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT) AS cantidad,
        try_cast(regexp_extract(precio_unitario, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS precio_unitario,
        try_cast(regexp_extract(descuento, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS descuento,
        try_cast(regexp_extract(fecha, '^ *(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE) AS fecha,
        nullif(canal, '') AS canal,
        nullif(tienda, '') AS tienda,
        nullif(pais, '') AS pais,
        try_cast(regexp_extract(monto, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS monto,
        id_linea,
        recibido_en
    FROM bronze_sales_csv
    WHERE NOT malformed
)
SELECT * EXCLUDE (recibido_en)
FROM typed
WHERE id_venta IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY recibido_en DESC, id_linea DESC) = 1
