-- uses: inventory_changes, stock_statuses
WITH last_changes AS (
    SELECT * FROM inventory_changes WHERE change_type != 'malformed'
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY msg_offset DESC, msg_partition DESC
    ) = 1
)
SELECT inventory_id, product_id, store_id, quantity AS current_quantity, min_stock_level,
       max_stock_level, product_name, product_category, unit_cost, unit_price, store_name, region,
       inventory_status, last_updated
FROM last_changes JOIN products USING (product_id) JOIN stores USING (store_id)
JOIN stock_statuses ON levels IS NOT DISTINCT FROM (quantity, min_stock_level, max_stock_level)
