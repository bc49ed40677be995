-- uses: current_sales, current_customers
SELECT customer_id, first_name, last_name, email, loyalty_tier, registration_date,
       count(transaction_id) AS total_transactions, sum(total_amount) AS lifetime_spend,
       max(transaction_date) AS last_purchase_date,
       DATE '2024-03-04' - max(transaction_date)::DATE AS days_since_last_purchase
FROM current_customers LEFT JOIN current_sales USING (customer_id)
GROUP BY ALL
