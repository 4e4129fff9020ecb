-- Buyers and revenue of each first-purchase month in each later month.
-- uses: exact_sales
WITH members AS (
    SELECT
        id_cliente,
        date_trunc('month', min(fecha))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM exact_sales
    GROUP BY id_cliente
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, fecha)::INT AS months_since,
    count(DISTINCT id_cliente) AS buyers,
    cohort_size,
    buyers / cohort_size AS retention,
    sum(amount)::DOUBLE AS revenue
FROM exact_sales
JOIN members USING (id_cliente)
WHERE fecha IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
