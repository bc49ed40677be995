-- uses: topic_sales, inventory_changes
WITH updates AS (
    SELECT DISTINCT inventory_id, product_id, store_id, last_updated FROM inventory_changes
)
SELECT transaction_id, s.store_id, s.product_id, transaction_date,
       count(last_updated) AS stock_updates, min(last_updated) AS first_update
FROM topic_sales AS s
LEFT JOIN updates AS u
       ON s.store_id = u.store_id AND s.product_id = u.product_id
      AND last_updated BETWEEN transaction_date AND transaction_date + INTERVAL 10 MINUTE
WHERE s.store_id IS NOT NULL AND s.product_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
