SELECT store_id, sum(total_amount) AS total_revenue, count(transaction_id) AS transaction_count
FROM sales_staging
GROUP BY store_id
