-- Clean sales with their customer's attributes, year and month.
-- uses: silver_sales_clean, silver_customers_clean
SELECT
    s.id_cliente,
    s.* EXCLUDE (id_cliente),
    c.* EXCLUDE (id_cliente),
    year(fecha)::INT AS anio,
    month(fecha)::INT AS mes
FROM silver_sales_clean s
LEFT JOIN silver_customers_clean c ON s.id_cliente = c.id_cliente
