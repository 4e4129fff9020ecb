-- Every record of every customer: the master's row, which has no time, and the delivered ones.
-- uses: silver_customers_clean, bronze_customers_json
SELECT *, NULL::TIMESTAMP AS recibido_en, NULL::BIGINT AS id_linea FROM silver_customers_clean
UNION ALL
SELECT
    id_cliente,
    coalesce(segmento, 'Sin segmento'),
    coalesce(ciudad, 'Sin ciudad'),
    antiguedad_meses,
    recibido_en,
    id_linea
FROM bronze_customers_json
WHERE id_cliente IS NOT NULL
