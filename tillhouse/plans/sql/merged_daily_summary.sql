-- uses: current_sales
WITH early_sales AS (
    SELECT * FROM sales_staging WHERE _etl_loaded_at < '2024-02-20'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _etl_loaded_at DESC) = 1
),
stamped AS (
    SELECT *, TIMESTAMPTZ '2024-02-19 02:00:00' AS last_updated FROM early_sales
    UNION ALL
    SELECT *, TIMESTAMPTZ '2024-03-04 02:00:00' FROM current_sales
    WHERE transaction_date::DATE BETWEEN '2024-02-12' AND '2024-02-25'
)
SELECT store_id, transaction_date::DATE AS sale_date, sum(total_amount) AS daily_revenue,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
       avg(total_amount) AS avg_basket_size, last_updated
FROM stamped SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
WHERE transaction_date IS NOT NULL
GROUP BY store_id, sale_date, last_updated
QUALIFY row_number() OVER (PARTITION BY store_id, sale_date ORDER BY last_updated DESC) = 1
