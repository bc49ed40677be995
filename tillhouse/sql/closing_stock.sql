-- uses: trading_days
WITH closing AS (
    SELECT * FROM inventory_staging JOIN trading_days ON last_updated::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, day ORDER BY last_updated DESC, _etl_loaded_at DESC
    ) = 1
),
counted AS (SELECT * FROM closing JOIN products USING (product_id))
SELECT store_id, day AS stock_date, count(quantity) AS record_count,
       coalesce(sum(quantity), 0)::BIGINT AS units_on_hand,
       coalesce(sum(quantity::DECIMAL(19, 0) * unit_cost), 0) AS stock_value,
       count(*) FILTER (quantity <= 0) AS out_of_stock
FROM (SELECT store_id, day FROM stores, trading_days) LEFT JOIN counted USING (store_id, day)
GROUP BY ALL
