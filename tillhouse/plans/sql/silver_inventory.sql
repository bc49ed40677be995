-- uses: stock_statuses
SELECT * EXCLUDE (_etl_loaded_at, levels, inventory_status),
       DATE '2024-03-04' - last_updated::DATE AS days_since_update, inventory_status
FROM inventory_staging
JOIN stock_statuses ON levels IS NOT DISTINCT FROM (quantity, min_stock_level, max_stock_level)
WHERE product_id IS NOT NULL AND store_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, store_id
    ORDER BY last_updated DESC NULLS LAST, _etl_loaded_at DESC, inventory_id DESC
) = 1
