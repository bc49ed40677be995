-- uses: typed_source_sales, fit_source_inventory
WITH stored (table_name, loaded_at, id, amount) AS (
    SELECT 'sales_staging', _etl_loaded_at, transaction_id, total_amount FROM sales_staging
    UNION ALL
    SELECT 'customer_staging', _etl_loaded_at, customer_id, NULL FROM customer_staging
    UNION ALL
    SELECT 'inventory_staging', _etl_loaded_at, inventory_id, quantity FROM inventory_staging
    UNION ALL
    SELECT 'sales_staging', NULL, transaction_id, total_amount
    FROM typed_source_sales WHERE fit AND transaction_date::DATE = '2024-03-03'
    UNION ALL
    SELECT 'customer_staging', NULL, customer_id, NULL
    FROM oltp_customers WHERE last_updated::DATE = '2024-03-03'
    UNION ALL
    SELECT 'inventory_staging', NULL, inventory_id, quantity
    FROM fit_source_inventory WHERE last_updated::DATE = '2024-03-03'
)
SELECT table_name, coalesce(loaded_at, '2024-03-04 02:05:00') AS _etl_loaded_at,
       count(*) AS row_count, count(DISTINCT id) AS id_count, sum(amount) AS control_total
FROM stored
GROUP BY ALL
