-- uses: facts
WITH weekly AS (
    SELECT date_trunc('week', sale_date)::DATE AS week, product_id,
           sum(quantity) AS units, sum(total_amount) AS amount
    FROM facts
    WHERE quantity > 0 AND total_amount > 0
    GROUP BY ALL
),
earlier AS (
    SELECT week + 7 AS week, product_id, units AS old_units, amount AS old_amount FROM weekly
)
SELECT week, product_category, coalesce(sum(old_amount), 0) AS revenue_before,
       coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(old_amount * (units / old_units) - old_amount), 0) AS volume_effect,
       coalesce(sum(amount - old_amount * (units / old_units)), 0) AS price_effect,
       coalesce(sum(amount) FILTER (old_amount IS NULL), 0) AS gained_products_effect,
       coalesce(-sum(old_amount) FILTER (amount IS NULL), 0) AS lost_products_effect
FROM weekly FULL JOIN earlier USING (week, product_id) JOIN products USING (product_id)
WHERE week BETWEEN '2023-11-13' AND '2024-02-26'
GROUP BY week, product_category
