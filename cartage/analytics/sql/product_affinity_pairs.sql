-- Each product's five most frequent partners, by brute force.
-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY id_producto) AS n_baskets FROM basket_items)
SELECT
    a.id_producto,
    row_number() OVER (PARTITION BY a.id_producto ORDER BY count(*) DESC, b.id_producto)::INT AS rank_no,
    b.id_producto AS partner_id,
    count(*) AS n_together,
    count(*) / a.n_baskets AS confidence,
    confidence * (SELECT max(basket) FROM items) / b.n_baskets AS lift
FROM items a
JOIN items b ON a.basket = b.basket AND a.id_producto <> b.id_producto
GROUP BY a.id_producto, b.id_producto, a.n_baskets, b.n_baskets
HAVING count(*) >= 2
QUALIFY rank_no <= 5
