-- uses: current_inventory, shelf_demand, trading_days
WITH shelves AS (
    SELECT store_id, product_id, sum(min_stock_level)::BIGINT AS min_stock_level
    FROM current_inventory SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
    GROUP BY ALL
),
shelf_days AS (SELECT * FROM shelves JOIN trading_days ON day >= '2024-01-08')
SELECT store_id, product_id, min_stock_level, sum(coalesce(units, 0)) / 56 AS daily_mean,
       stddev_pop(coalesce(units, 0)) AS daily_deviation,
       -- The factor is the 95th percentile of the standard normal distribution.
       ceil(7 * daily_mean + 1.6448536269514715 * sqrt(7) * daily_deviation)::BIGINT
           AS reorder_point,
       coalesce(min_stock_level, 0) < reorder_point AS minimum_too_low
FROM shelf_days LEFT JOIN shelf_demand USING (store_id, product_id, day)
GROUP BY store_id, product_id, min_stock_level
