-- What becomes of the lines of each delivered sales file.
-- uses: bronze_sales_csv, newest_sale_changes, silver_sales_clean
WITH lines AS (
    SELECT
        archivo,
        malformed OR try_cast(regexp_extract(b.id_venta, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) IS NULL
            AS is_faulty,
        coalesce(c.id_cliente IS NOT NULL AND c.monto > 0, false) AS is_valid_winner,
        s.id_venta IS NOT NULL AS replaces
    FROM bronze_sales_csv b
    LEFT JOIN newest_sale_changes c USING (id_linea)
    LEFT JOIN silver_sales_clean s ON s.id_venta = c.id_venta
)
SELECT
    archivo,
    count(*) AS n_lines,
    count(*) FILTER (is_faulty) AS quarantined,
    count(*) FILTER (is_valid_winner AND NOT replaces) AS inserted,
    count(*) FILTER (is_valid_winner AND replaces) AS corrected,
    count(*) FILTER (replaces AND NOT is_valid_winner) AS cancelled,
    n_lines - quarantined - inserted - corrected - cancelled AS idle
FROM lines
GROUP BY archivo
