-- uses: current_inventory, stock_statuses
SELECT inventory_id, product_id, store_id, quantity AS current_quantity, min_stock_level,
       max_stock_level, product_name, product_category, unit_cost, unit_price, store_name, region,
       inventory_status, last_updated
FROM current_inventory JOIN products USING (product_id) JOIN stores USING (store_id)
JOIN stock_statuses ON levels IS NOT DISTINCT FROM (quantity, min_stock_level, max_stock_level)
