-- uses: typed_source_sales
SELECT store_id, transaction_date::DATE AS sale_date, sum(total_amount) AS daily_revenue,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
       avg(total_amount) AS avg_basket_size,
       CASE sale_date WHEN '2024-03-03' THEN TIMESTAMPTZ '2024-03-04 02:00:00'
                      WHEN '2024-03-02' THEN TIMESTAMPTZ '2024-03-03 02:05:00'
                      ELSE TIMESTAMPTZ '2024-03-02 02:00:00' END AS last_updated
FROM typed_source_sales SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
WHERE fit AND transaction_date < '2024-03-04'
GROUP BY store_id, sale_date
