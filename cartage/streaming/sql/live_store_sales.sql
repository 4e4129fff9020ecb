-- Daily store totals over the newest delivered version of each sale.
-- uses: newest_sale_changes
SELECT tienda, fecha, count(*) AS n_sales, sum(monto) AS revenue
FROM newest_sale_changes
WHERE id_cliente IS NOT NULL AND monto > 0
GROUP BY ALL
