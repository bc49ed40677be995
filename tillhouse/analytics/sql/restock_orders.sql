-- uses: current_inventory
SELECT store_id, product_id, count(*) AS record_count,
       sum(max_stock_level::BIGINT - quantity)::BIGINT AS order_units,
       order_units * unit_cost AS order_cost,
       sum(order_cost) OVER (PARTITION BY store_id) AS store_order_cost
FROM current_inventory JOIN products USING (product_id) JOIN stores USING (store_id)
WHERE quantity <= min_stock_level AND quantity < max_stock_level
GROUP BY store_id, product_id, unit_cost
