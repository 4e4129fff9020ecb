-- The versions of each customer's segment and city.
-- uses: customer_records
WITH moments AS (
    SELECT * FROM customer_records
    WHERE id_cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cliente, recibido_en ORDER BY id_linea DESC) = 1
),
openers AS (
    SELECT * FROM moments
    QUALIFY [segmento, ciudad]
        IS DISTINCT FROM lag([segmento, ciudad]) OVER (PARTITION BY id_cliente ORDER BY recibido_en NULLS FIRST)
)
SELECT
    id_cliente,
    (row_number() OVER in_order)::INT AS version_no,
    segmento,
    ciudad,
    recibido_en AS valid_from,
    lead(recibido_en) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY id_cliente ORDER BY recibido_en NULLS FIRST)
