-- uses: facts
SELECT store_id, product_id, sale_date AS day, sum(quantity) AS units
FROM facts
WHERE quantity > 0
GROUP BY ALL
