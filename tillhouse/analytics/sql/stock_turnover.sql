-- uses: closing_stock, facts
WITH held AS (
    SELECT store_id, date_trunc('month', stock_date)::DATE AS sale_month, count(*) AS days,
           avg(stock_value) AS mean_stock_value
    FROM closing_stock
    GROUP BY ALL
),
judged AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_cost AS goods, EXISTS (
        FROM inventory_staging AS reading
        WHERE reading.store_id = facts.store_id AND reading.product_id = facts.product_id
          AND reading.quantity IS NOT NULL AND reading.last_updated::DATE <= facts.sale_date
    ) AS covered
    FROM facts
    WHERE sale_date BETWEEN '2023-11-01' AND '2024-03-03'
),
sold AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month,
           sum(goods) FILTER (covered) AS cost, sum(goods) FILTER (NOT covered) AS uncovered,
           sum(gross_profit) FILTER (covered) AS profit
    FROM judged
    GROUP BY ALL
)
SELECT held.*, coalesce(cost, 0) AS cost_of_goods, coalesce(uncovered, 0) AS uncovered_cost,
       CASE WHEN mean_stock_value > 0 THEN cost_of_goods / mean_stock_value * 365 / days END
           AS turns_per_year,
       CASE WHEN mean_stock_value > 0 THEN coalesce(profit, 0) / mean_stock_value * 365 / days END
           AS return_on_stock
FROM held LEFT JOIN sold USING (store_id, sale_month)
