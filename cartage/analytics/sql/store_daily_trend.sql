-- Each store's day against the 28 calendar days before it, with the empty ones spelled out.
-- uses: exact_sales
WITH daily AS (
    SELECT tienda, fecha, sum(amount)::DOUBLE AS revenue FROM exact_sales WHERE fecha IS NOT NULL GROUP BY ALL
),
with_past AS (
    SELECT d.*, coalesce(p.revenue, 0) AS past
    FROM (SELECT *, unnest(range(1, 29))::INT AS days_back FROM daily) d
    LEFT JOIN daily p ON d.tienda IS NOT DISTINCT FROM p.tienda AND p.fecha = d.fecha - d.days_back
)
SELECT
    tienda,
    fecha,
    revenue,
    revenue + sum(past) FILTER (days_back < 7) AS week_revenue,
    avg(past) AS base_mean,
    stddev_pop(past) AS base_sd,
    base_sd > 0 AND revenue - base_mean > 3 * base_sd AS unusual
FROM with_past
GROUP BY tienda, fecha, revenue
