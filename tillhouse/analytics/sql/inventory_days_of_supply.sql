-- uses: current_sales, current_inventory
WITH stock AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS on_hand
    FROM current_inventory
    GROUP BY ALL
),
sold AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS units
    FROM current_sales
    WHERE transaction_date::DATE BETWEEN '2024-02-05' AND '2024-03-03'
    GROUP BY ALL
)
SELECT store_id, product_id, on_hand, coalesce(units, 0) AS units_28d,
       CASE WHEN units_28d > 0 THEN 28 * on_hand / units_28d END AS days_of_supply,
       coalesce(on_hand > 0 AND units_28d <= 0, false) AS dead_stock,
       on_hand * unit_cost AS stock_value
FROM stock JOIN products USING (product_id) JOIN stores USING (store_id)
LEFT JOIN sold USING (store_id, product_id)
