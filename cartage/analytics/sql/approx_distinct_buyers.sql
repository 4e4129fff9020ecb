-- The true numbers of buyers that the sketches estimate.
-- uses: silver_sales_clean
SELECT canal, month_start, count(*) AS n_sales, count(DISTINCT id_cliente) AS buyers
FROM (SELECT *, date_trunc('month', fecha)::DATE AS month_start FROM silver_sales_clean WHERE fecha IS NOT NULL)
GROUP BY GROUPING SETS ((canal, month_start), (canal))
