-- Clean sales with the amount as a decimal, so that sums are exact.
-- uses: silver_sales_clean
SELECT *, monto::VARCHAR::DECIMAL(30, 9) AS amount FROM silver_sales_clean
