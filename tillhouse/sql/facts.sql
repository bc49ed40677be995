-- uses: current_sales
SELECT sale.*, product.* EXCLUDE (product_id, unit_price), store.* EXCLUDE (store_id),
       product.unit_price AS list_price,
       total_amount - quantity::DECIMAL(19, 0) * unit_cost AS gross_profit,
       transaction_date::DATE AS sale_date
FROM current_sales AS sale
JOIN products AS product USING (product_id)
JOIN stores AS store USING (store_id)
