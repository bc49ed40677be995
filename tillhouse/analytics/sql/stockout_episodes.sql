WITH readings AS (
    SELECT * FROM inventory_staging
    WHERE last_updated IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, last_updated ORDER BY _etl_loaded_at DESC
    ) = 1
),
runs AS (
    SELECT *, count(*) FILTER (quantity > 0) OVER in_time AS run,
           lead(last_updated) OVER in_time AS next_reading
    FROM readings
    WINDOW in_time AS (PARTITION BY inventory_id ORDER BY last_updated)
)
SELECT inventory_id, min(last_updated) AS out_since,
       arg_min_null(product_id, last_updated) AS product_id,
       arg_min_null(store_id, last_updated) AS store_id,
       arg_max_null(next_reading, last_updated) AS back_at, count(*) AS reading_count,
       min(quantity) AS lowest_quantity,
       (epoch_us(back_at) - epoch_us(out_since)) / 3.6e9 AS hours_out
FROM runs
WHERE quantity <= 0
GROUP BY inventory_id, run
