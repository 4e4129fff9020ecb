-- Each channel's monthly change in revenue, split into units, prices, and products that come or go.
-- uses: exact_sales
WITH sold AS (
    SELECT
        {'canal': canal, 'product': if(cantidad > 0, id_producto, NULL)} AS line,
        date_trunc('month', fecha)::DATE AS month_start,
        sum(amount) AS r,
        sum(cantidad) AS q
    FROM exact_sales
    WHERE fecha IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT line, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, r AS r0, q AS q0 FROM sold
)
SELECT
    line.canal,
    month_start,
    sum(r)::DOUBLE AS revenue,
    coalesce(sum(r0), 0)::DOUBLE AS previous_revenue,
    coalesce(fsum((q - q0) * r0::DOUBLE / q0) FILTER (line.product IS NOT NULL), 0) AS volume_effect,
    coalesce(fsum(r::DOUBLE - q * r0::DOUBLE / q0) FILTER (line.product IS NOT NULL), 0) AS price_effect,
    coalesce(sum(r) FILTER (line.product IS NOT NULL AND r0 IS NULL), 0)::DOUBLE AS gained,
    coalesce(sum(r0) FILTER (line.product IS NOT NULL AND r IS NULL), 0)::DOUBLE AS lost,
    coalesce(sum(coalesce(r, 0) - coalesce(r0, 0)) FILTER (line.product IS NULL), 0)::DOUBLE AS other_effect
FROM sold
FULL JOIN earlier USING (line, month_start)
GROUP BY ALL
HAVING count(r) > 0
