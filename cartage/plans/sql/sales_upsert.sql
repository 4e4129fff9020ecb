-- The clean sales after all deliveries.
-- uses: silver_sales_clean, newest_sale_changes
SELECT * FROM newest_sale_changes WHERE id_cliente IS NOT NULL AND monto > 0
UNION ALL
SELECT *, NULL FROM silver_sales_clean ANTI JOIN newest_sale_changes USING (id_venta)
