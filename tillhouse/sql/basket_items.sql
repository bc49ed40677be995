-- uses: facts
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, transaction_date) AS basket,
       product_id
FROM facts
WHERE quantity > 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
