-- Sales by country, store and channel, with subtotals.
-- uses: exact_sales
SELECT
    (3 - grouping(pais) - grouping(tienda) - grouping(canal))::INT AS level_no,
    pais,
    tienda,
    canal,
    count(*) AS n_sales,
    sum(amount)::DOUBLE AS revenue,
    sum(cantidad)::BIGINT AS units,
    count(DISTINCT id_cliente) AS buyers
FROM exact_sales
GROUP BY ROLLUP (pais, tienda, canal)
HAVING count(*) > 0
