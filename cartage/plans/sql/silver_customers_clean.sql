-- The greatest row of each customer, with defaults for a missing segment or city.
SELECT
    id_cliente,
    coalesce(c.segmento, 'Sin segmento') AS segmento,
    coalesce(c.ciudad, 'Sin ciudad') AS ciudad,
    antiguedad_meses
FROM clientes c
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY c.segmento DESC, c.ciudad DESC, antiguedad_meses DESC) = 1
