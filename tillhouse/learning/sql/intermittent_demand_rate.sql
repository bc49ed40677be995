-- uses: facts
WITH days AS (
    SELECT store_id, product_id, sale_date, sum(quantity) AS units
    FROM facts
    WHERE quantity > 0 AND sale_date BETWEEN '2023-11-01' AND '2024-03-03'
    GROUP BY ALL
),
weighted AS (
    SELECT *, sale_date - lag(sale_date, 1, DATE '2023-10-31') OVER in_time AS gap,
           pow(0.9, count(*) OVER (PARTITION BY store_id, product_id) - row_number() OVER in_time)
               * if(row_number() OVER in_time = 1, 1, 0.1) AS weight
    FROM days
    WINDOW in_time AS (PARTITION BY store_id, product_id ORDER BY sale_date)
)
SELECT store_id, product_id, count(*) AS demand_days, sum(weight * units) AS smoothed_units,
       sum(weight * gap) AS smoothed_gap, smoothed_units / smoothed_gap AS daily_demand
FROM weighted
GROUP BY store_id, product_id
