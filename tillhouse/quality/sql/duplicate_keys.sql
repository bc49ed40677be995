WITH all_rows (table_name, key_value, loaded_at, content) AS (
    SELECT 'sales_staging', transaction_id, _etl_loaded_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (_etl_loaded_at)))) FROM sales_staging
    UNION ALL
    SELECT 'customer_staging', customer_id, _etl_loaded_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (_etl_loaded_at)))) FROM customer_staging
    UNION ALL
    SELECT 'inventory_staging', inventory_id, _etl_loaded_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (_etl_loaded_at)))) FROM inventory_staging
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT loaded_at) AS load_count,
       count(DISTINCT content) AS version_count, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded
FROM all_rows
GROUP BY ALL
HAVING row_count > 1
