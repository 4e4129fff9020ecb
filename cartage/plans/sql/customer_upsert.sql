-- The newest record of each customer.
-- uses: customer_records
SELECT id_cliente, segmento, ciudad, antiguedad_meses, recibido_en AS updated_at
FROM customer_records
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY recibido_en DESC, id_linea DESC) = 1
