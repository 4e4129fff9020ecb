-- The sales whose amount is more than a cent off.
-- uses: exact_sales
WITH recomputed AS (
    SELECT *, round(
        cantidad * precio_unitario::VARCHAR::DECIMAL(20, 9) * (1 - descuento::VARCHAR::DECIMAL(20, 9)), 2
    ) AS due
    FROM exact_sales
)
SELECT id_venta, tienda, monto, due::DOUBLE AS expected, (amount - due)::DOUBLE AS difference
FROM recomputed
WHERE abs(amount - due) > 0.01
