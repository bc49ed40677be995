-- uses: live_sales
SELECT store_id, transaction_date::DATE AS sale_date, sum(total_amount) AS daily_revenue,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
       avg(total_amount) AS avg_basket_size
FROM live_sales SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
