-- uses: topic_sales
SELECT date_trunc('hour', transaction_date) AS sale_hour, store_id, store_name, region,
       product_category, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       sum(total_amount) AS revenue, avg(total_amount) AS avg_transaction_value
FROM topic_sales JOIN products USING (product_id) JOIN stores USING (store_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
