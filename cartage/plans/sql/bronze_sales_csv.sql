-- Delivered sales lines, split at the commas that stand outside quotes.
WITH split AS (
    SELECT *, [
        nullif(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(linea || ',', '("[^"]*"|[^,]*),', 1)
    ] AS fields
    FROM ventas_csv
    WHERE trim(linea, ' ') <> ''
        AND linea <> 'id_venta,id_cliente,id_producto,cantidad,precio_unitario,descuento,fecha,canal,tienda,pais,monto'
)
SELECT
    id_linea,
    archivo,
    recibido_en,
    fields[1] AS id_venta,
    fields[2] AS id_cliente,
    fields[3] AS id_producto,
    fields[4] AS cantidad,
    fields[5] AS precio_unitario,
    fields[6] AS descuento,
    fields[7] AS fecha,
    fields[8] AS canal,
    fields[9] AS tienda,
    fields[10] AS pais,
    fields[11] AS monto,
    len(fields) <> 11 AS malformed
FROM split
