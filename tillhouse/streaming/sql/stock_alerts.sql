-- uses: inventory_changes
SELECT msg_partition, msg_offset, inventory_id, product_id, store_id, quantity, min_stock_level,
       last_updated, lag(quantity) OVER log AS previous_quantity
FROM inventory_changes
WHERE change_type != 'malformed'
WINDOW log AS (PARTITION BY inventory_id ORDER BY msg_offset, msg_partition)
QUALIFY quantity <= min_stock_level AND lag(quantity <= min_stock_level) OVER log IS NOT TRUE
