-- uses: current_inventory
WITH shelves AS (
    SELECT region, product_id, store_id, sum(quantity)::BIGINT AS held,
           ceil(1.5 * sum(min_stock_level)::BIGINT)::BIGINT AS low,
           greatest(low, floor(0.9 * sum(max_stock_level)::BIGINT)::BIGINT) AS high
    FROM current_inventory JOIN products USING (product_id) JOIN stores USING (store_id)
    WHERE region IS NOT NULL AND quantity IS NOT NULL
      AND min_stock_level IS NOT NULL AND max_stock_level IS NOT NULL
    GROUP BY region, product_id, store_id
),
queued AS (
    SELECT *, held > high AS offers, greatest(held - high, low - held) AS size,
           sum(size) OVER (PARTITION BY region, product_id, offers ORDER BY size DESC, store_id)
               AS upto
    FROM shelves
    WHERE size > 0
)
SELECT region, product_id, o.store_id AS from_store_id, n.store_id AS to_store_id,
       (least(o.upto, n.upto) - greatest(o.upto - o.size, n.upto - n.size))::BIGINT AS units
FROM queued AS o JOIN queued AS n USING (region, product_id)
WHERE o.offers AND NOT n.offers AND units > 0
