-- The narrowest type of each field in each delivered file.
-- uses: bronze_sales_csv
WITH cells AS (
    SELECT * FROM (SELECT * FROM bronze_sales_csv WHERE NOT malformed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id_venta, id_cliente, id_producto, cantidad, precio_unitario, descuento, fecha, canal, tienda, pais, monto
    ))
)
SELECT
    archivo,
    column_name,
    count(cell) AS n_values,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS INT)) THEN 'int'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'bigint'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)) THEN 'double'
        WHEN count(try_cast(regexp_extract(cell, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY ALL
