-- uses: inventory_changes
-- The status of every combination of quantity and levels that occurs, in whole numbers.
SELECT (quantity, min_stock_level, max_stock_level) AS levels,
       coalesce(
           if(quantity <= min_stock_level, 'Restock Required', NULL),
           if(2 * quantity::BIGINT < 3 * min_stock_level::BIGINT, 'Low Stock', NULL),
           if(10 * quantity::BIGINT > 9 * max_stock_level::BIGINT, 'Overstocked', 'Healthy')
       ) AS inventory_status
FROM (
    SELECT quantity, min_stock_level, max_stock_level FROM inventory_staging
    UNION
    SELECT quantity, min_stock_level, max_stock_level FROM inventory_changes
)
