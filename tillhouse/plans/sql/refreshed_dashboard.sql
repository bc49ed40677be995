SELECT date_trunc('hour', transaction_date) AS sale_hour, store_id, store_name, region,
       product_category, count(DISTINCT transaction_id) AS transactions,
       sum(quantity)::BIGINT AS units_sold, sum(total_amount) AS revenue,
       avg(total_amount) AS avg_transaction_value,
       TIMESTAMPTZ '2024-03-04 12:35:00' AS refreshed_at
FROM sales_staging JOIN products USING (product_id) JOIN stores USING (store_id)
WHERE transaction_date >= '2024-03-03 12:35:00'
GROUP BY ALL
