-- Buyers missing from the master, and customers without sales.
-- uses: exact_sales
SELECT
    id_cliente,
    'not_in_master' AS status,
    count(*) AS n_sales,
    sum(amount)::DOUBLE AS revenue,
    min(fecha) AS first_date,
    max(fecha) AS last_date
FROM exact_sales
ANTI JOIN clientes USING (id_cliente)
GROUP BY id_cliente
UNION ALL
SELECT DISTINCT id_cliente, 'no_sales', 0, 0, NULL::DATE, NULL::DATE
FROM clientes
ANTI JOIN exact_sales USING (id_cliente)
WHERE id_cliente IS NOT NULL
