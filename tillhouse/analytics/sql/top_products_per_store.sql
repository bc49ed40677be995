-- uses: facts
WITH monthly AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month, product_id, product_name,
           sum(total_amount) AS revenue, sum(quantity)::BIGINT AS units_sold
    FROM facts
    WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sale_month,
       row_number() OVER (PARTITION BY store_id, sale_month ORDER BY revenue DESC, product_id)
           AS sales_rank,
       product_id, product_name, revenue, units_sold
FROM monthly
QUALIFY sales_rank <= 10
