-- uses: basket_items
WITH RECURSIVE subsets (basket, product_ids, last_id, set_size) AS (
    SELECT basket, product_id, product_id, 1 FROM basket_items
    UNION ALL
    SELECT basket, product_ids || ',' || product_id, product_id, set_size + 1
    FROM subsets JOIN basket_items USING (basket)
    WHERE product_id > last_id AND set_size < 4
)
SELECT product_ids, set_size, count(*) AS basket_count,
       count(*) / (SELECT max(basket) FROM basket_items) AS support
FROM subsets
WHERE set_size >= 2
GROUP BY product_ids, set_size
HAVING count(*) >= 5 AND count(*) * 100000 >= (SELECT max(basket) FROM basket_items)
