-- Every raw sale in its proper types; text that does not fit is null.
SELECT
    id_venta,
    id_cliente,
    id_producto,
    try_cast(regexp_extract(cantidad, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT) AS cantidad,
    try_cast(regexp_extract(precio_unitario, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS precio_unitario,
    try_cast(regexp_extract(descuento, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS descuento,
    try_cast(regexp_extract(fecha, '^ *(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE) AS fecha,
    nullif(canal, '') AS canal,
    nullif(tienda, '') AS tienda,
    nullif(pais, '') AS pais,
    try_cast(regexp_extract(monto, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS monto
FROM ventas
