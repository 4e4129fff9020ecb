-- The frequent bundles of two to five products, by listing all bundles of all baskets.
-- uses: basket_items
WITH RECURSIVE bundles AS (
    SELECT basket, [id_producto] AS products FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, id_producto)
    FROM bundles
    JOIN basket_items USING (basket)
    WHERE id_producto > products[-1] AND len(products) < 5
)
SELECT
    products,
    len(products)::INT AS set_size,
    count(*) AS n_baskets,
    count(*) / (SELECT max(basket) FROM basket_items) AS support
FROM bundles
WHERE len(products) >= 2
GROUP BY products
HAVING count(*) >= (SELECT greatest(3, ceil(max(basket) / 5000)) FROM basket_items)
