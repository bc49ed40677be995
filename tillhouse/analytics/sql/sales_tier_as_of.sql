-- uses: current_sales, current_customers
SELECT transaction_id, s.customer_id, transaction_date, total_amount,
       past.loyalty_tier AS tier_at_sale, past._etl_loaded_at AS tier_loaded_at,
       today.loyalty_tier AS current_tier
FROM current_sales AS s
LEFT JOIN current_customers AS today ON s.customer_id = today.customer_id
LEFT JOIN customer_staging AS past
       ON s.customer_id = past.customer_id AND past._etl_loaded_at <= transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY past._etl_loaded_at DESC) = 1
