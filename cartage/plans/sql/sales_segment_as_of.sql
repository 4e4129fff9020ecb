-- Each sale with the customer version that was valid when its day began.
-- uses: silver_sales_clean, customer_history
SELECT id_venta, s.id_cliente, fecha, monto, version_no, segmento, ciudad
FROM silver_sales_clean s
LEFT JOIN customer_history h
    ON s.id_cliente = h.id_cliente
    AND fecha::TIMESTAMP >= coalesce(valid_from, '-infinity')
    AND fecha::TIMESTAMP < coalesce(valid_to, 'infinity')
