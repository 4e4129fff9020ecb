-- Recency, frequency and spend, each scored by the share of customers that are strictly worse.
-- uses: exact_sales
WITH customers AS (
    SELECT
        id_cliente,
        (max(max(fecha)) OVER () - max(fecha))::INT AS recency_days,
        count(*) AS n_sales,
        sum(amount) AS spend,
        count(*) OVER () AS n
    FROM exact_sales
    WHERE fecha IS NOT NULL
    GROUP BY id_cliente
)
SELECT
    id_cliente,
    recency_days,
    n_sales,
    spend::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_sales) - 1) // n)::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS m_score
FROM customers
