-- uses: current_sales
WITH published AS (
    SELECT DISTINCT * FROM sales_staging AS s
    WHERE _etl_loaded_at <= transaction_date::DATE + INTERVAL 26 HOUR
      AND NOT EXISTS (
          FROM sales_staging AS later
          WHERE later.transaction_id = s.transaction_id
            AND later._etl_loaded_at > s._etl_loaded_at
            AND later._etl_loaded_at <= s.transaction_date::DATE + INTERVAL 26 HOUR
      )
),
sides AS (
    SELECT *, false AS is_current FROM published UNION ALL SELECT *, true FROM current_sales
)
SELECT store_id, transaction_date::DATE AS sale_date,
       count(*) FILTER (NOT is_current) AS published_count,
       count(*) FILTER (is_current) AS current_count,
       coalesce(sum(total_amount) FILTER (NOT is_current), 0) AS published_revenue,
       coalesce(sum(total_amount) FILTER (is_current), 0) AS current_revenue,
       current_revenue - published_revenue AS revenue_change
FROM sides SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
WHERE transaction_date IS NOT NULL
GROUP BY store_id, sale_date
HAVING published_count != current_count OR revenue_change != 0
