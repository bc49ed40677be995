-- uses: facts
SELECT store_id, sale_date, sum(total_amount) AS daily_revenue, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count, avg(total_amount) AS avg_basket_size
FROM facts
WHERE sale_date IS NOT NULL
GROUP BY ALL
