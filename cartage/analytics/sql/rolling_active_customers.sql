-- Distinct buyers per channel in the 1, 7 and 30 days up to each day with sales.
-- uses: silver_sales_clean
WITH visits AS (
    SELECT DISTINCT canal, id_cliente, fecha, min(fecha) OVER (PARTITION BY canal, id_cliente) AS first_day
    FROM silver_sales_clean
    WHERE fecha IS NOT NULL
)
SELECT
    d.canal,
    d.fecha,
    count(DISTINCT id_cliente) FILTER (v.fecha = d.fecha) AS buyers_1d,
    count(DISTINCT id_cliente) FILTER (v.fecha > d.fecha - 7) AS buyers_7d,
    count(DISTINCT id_cliente) AS buyers_30d,
    count(DISTINCT id_cliente) FILTER (first_day = d.fecha) AS new_buyers
FROM (SELECT DISTINCT canal, fecha FROM visits) d
JOIN visits v ON d.canal IS NOT DISTINCT FROM v.canal AND v.fecha BETWEEN d.fecha - 29 AND d.fecha
GROUP BY ALL
