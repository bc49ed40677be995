-- uses: basket_items
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b, pair_baskets / baskets_a AS confidence,
       pair_baskets * (SELECT max(basket) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING pair_baskets >= 3
