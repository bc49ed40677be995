-- uses: current_sales
SELECT *, transaction_date::DATE AS sale_date
FROM current_sales
WHERE total_amount > 0 AND customer_id IS NOT NULL
