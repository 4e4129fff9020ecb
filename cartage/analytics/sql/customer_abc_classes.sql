-- All customers by revenue, classed by the share that those ahead of them hold.
-- uses: exact_sales
WITH ranked AS (
    SELECT
        id_cliente,
        sum(amount) AS own,
        row_number() OVER best_first AS rank_no,
        sum(sum(amount)) OVER best_first AS held,
        sum(sum(amount)) OVER () AS overall
    FROM exact_sales
    GROUP BY id_cliente
    WINDOW best_first AS (ORDER BY sum(amount) DESC, id_cliente)
)
SELECT
    id_cliente,
    own::DOUBLE AS revenue,
    rank_no,
    held::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE WHEN held - own < 0.80 * overall THEN 'A' WHEN held - own < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
