-- uses: current_sales, sales_changes, live_sales
WITH sides AS (
    SELECT *, false AS live FROM current_sales
    UNION ALL BY NAME
    SELECT *, true AS live FROM current_sales ANTI JOIN sales_changes USING (transaction_id)
    UNION ALL BY NAME
    SELECT *, true AS live FROM live_sales
)
SELECT store_id, transaction_date::DATE AS sale_date,
       count(*) FILTER (NOT live) AS batch_count, count(*) FILTER (live) AS live_count,
       coalesce(sum(total_amount) FILTER (NOT live), 0) AS batch_revenue,
       coalesce(sum(total_amount) FILTER (live), 0) AS live_revenue
FROM sides
GROUP BY ALL
