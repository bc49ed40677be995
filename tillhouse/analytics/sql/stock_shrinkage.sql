-- uses: current_sales, current_deliveries
WITH counts AS (
    SELECT * FROM stock_counts
    QUALIFY row_number() OVER (PARTITION BY count_id ORDER BY _etl_loaded_at DESC) = 1
),
readings AS (
    SELECT store_id, product_id, counted_at, arg_max(quantity, count_id) AS units
    FROM counts SEMI JOIN stores USING (store_id)
    WHERE counted_at IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
),
periods AS (
    SELECT store_id, product_id, counted_at AS period_start, units AS opening_units,
           lead(counted_at) OVER shelf AS period_end, lead(units) OVER shelf AS closing_units
    FROM readings
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY counted_at)
),
movements (store, product, moment, delivered, sold) AS (
    SELECT store_id, product_id, received_at, units_received, 0 FROM current_deliveries
    UNION ALL
    SELECT store_id, product_id, transaction_date, 0, quantity FROM current_sales
),
summed AS (
    SELECT store_id, product_id, period_start, period_end, opening_units,
           coalesce(sum(delivered), 0)::BIGINT AS delivered_units,
           coalesce(sum(sold), 0)::BIGINT AS sold_units, closing_units
    FROM periods LEFT JOIN movements
        ON store = store_id AND product = product_id
        AND moment > period_start AND moment <= period_end
    WHERE period_end IS NOT NULL
    GROUP BY ALL
)
SELECT summed.*, opening_units + delivered_units - sold_units - closing_units AS lost_units,
       lost_units::DECIMAL(20, 0) * unit_cost AS lost_value
FROM summed JOIN products USING (product_id)
