-- uses: shelf_demand, trading_days
WITH records AS (
    SELECT * FROM inventory_staging JOIN trading_days ON last_updated::DATE < day
    WHERE quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, day ORDER BY last_updated DESC, _etl_loaded_at DESC
    ) = 1
),
mornings AS (
    SELECT store_id, product_id, day, sum(quantity) <= 0 AS empty FROM records GROUP BY ALL
),
shelves AS (
    SELECT store_id, product_id, count(*) FILTER (empty) AS empty_days,
           coalesce(sum(units) FILTER (empty), 0)::BIGINT AS units_on_empty_days,
           sum(coalesce(units, 0)) FILTER (NOT empty) / count(*) FILTER (NOT empty) AS daily_demand
    FROM mornings LEFT JOIN shelf_demand USING (store_id, product_id, day)
    GROUP BY store_id, product_id
)
SELECT shelves.*,
       CASE WHEN daily_demand IS NOT NULL
            THEN greatest(daily_demand * empty_days - units_on_empty_days, 0) END AS lost_units,
       lost_units * unit_price AS lost_revenue
FROM shelves JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
WHERE empty_days > 0
