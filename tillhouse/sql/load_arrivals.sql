-- uses: trading_days
WITH loads AS (
    SELECT 'sales_staging' AS source, _etl_loaded_at FROM sales_staging
    UNION ALL
    SELECT 'customer_staging', _etl_loaded_at FROM customer_staging
    UNION ALL
    SELECT 'inventory_staging', _etl_loaded_at FROM inventory_staging
),
expected AS (
    SELECT unnest(['sales_staging', 'customer_staging', 'inventory_staging']) AS table_name, day
    FROM trading_days
)
SELECT table_name, day AS business_day, min(_etl_loaded_at) AS first_loaded,
       count(DISTINCT _etl_loaded_at) AS load_count, count(_etl_loaded_at) AS row_count,
       CASE WHEN load_count = 0 THEN 'missing'
            WHEN first_loaded > day + INTERVAL 26 HOUR THEN 'late'
            WHEN load_count > 1 THEN 'repeated' ELSE 'on_time' END AS status
FROM expected LEFT JOIN loads ON source = table_name AND _etl_loaded_at::DATE = day + 1
GROUP BY table_name, day
