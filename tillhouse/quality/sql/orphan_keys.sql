-- uses: current_sales, current_inventory
WITH orphans (model, column_name, missing_value, loaded_at) AS (
    SELECT 'stg_sales', 'store_id', store_id::VARCHAR, _etl_loaded_at
    FROM current_sales ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'stg_sales', 'product_id', product_id, _etl_loaded_at
    FROM current_sales ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'stg_sales', 'customer_id', customer_id, _etl_loaded_at
    FROM current_sales ANTI JOIN customer_staging USING (customer_id)
    UNION ALL
    SELECT 'stg_inventory', 'store_id', store_id::VARCHAR, _etl_loaded_at
    FROM current_inventory ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'stg_inventory', 'product_id', product_id, _etl_loaded_at
    FROM current_inventory ANTI JOIN products USING (product_id)
)
SELECT model, column_name, missing_value, count(*) AS failing_rows,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
