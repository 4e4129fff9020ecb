-- Each product's least-squares line of quantity over discount.
-- uses: silver_sales_clean
WITH fits AS (
    SELECT
        id_producto,
        count(*) AS n_sales,
        count(DISTINCT descuento) AS discounts,
        count(DISTINCT cantidad) AS quantities,
        regr_slope(cantidad, descuento) AS slope,
        regr_intercept(cantidad, descuento) AS intercept,
        regr_r2(cantidad, descuento) AS r_squared
    FROM silver_sales_clean
    WHERE id_producto IS NOT NULL AND cantidad IS NOT NULL AND descuento IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_producto,
    n_sales,
    if(discounts > 1, slope, NULL) AS slope,
    if(discounts > 1, intercept, NULL) AS intercept,
    if(discounts > 1 AND quantities > 1, r_squared, NULL) AS r_squared
FROM fits
