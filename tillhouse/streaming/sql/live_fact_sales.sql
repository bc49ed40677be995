-- uses: topic_sales, current_customers
SELECT topic_sales.*, products.* EXCLUDE (product_id, unit_price),
       total_amount - quantity::DECIMAL(19, 0) * unit_cost AS gross_profit,
       loyalty_tier, stores.* EXCLUDE (store_id)
FROM topic_sales JOIN products USING (product_id) JOIN stores USING (store_id)
LEFT JOIN current_customers USING (customer_id)
