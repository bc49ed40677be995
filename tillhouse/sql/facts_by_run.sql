-- The full fact as each of three successive runs would build it from the loads it sees.
WITH runs (run, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2024-02-01'), (2, TIMESTAMPTZ '2024-03-01'), (3, TIMESTAMPTZ 'infinity')
),
seen_sales AS (
    SELECT run, sales_staging.* FROM sales_staging JOIN runs ON _etl_loaded_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY run, transaction_id ORDER BY _etl_loaded_at DESC) = 1
),
seen_tiers AS (
    SELECT run, customer_id, arg_max_null(loyalty_tier, _etl_loaded_at) AS loyalty_tier
    FROM customer_staging JOIN runs ON _etl_loaded_at < cutoff
    GROUP BY ALL
)
SELECT seen_sales.*, products.* EXCLUDE (product_id, unit_price),
       total_amount - quantity::DECIMAL(19, 0) * unit_cost AS gross_profit,
       loyalty_tier, stores.* EXCLUDE (store_id)
FROM seen_sales
JOIN products USING (product_id)
JOIN stores USING (store_id)
LEFT JOIN seen_tiers USING (run, customer_id)
