-- uses: current_sales
SELECT transaction_id, store_id, quantity, unit_price, total_amount,
       quantity::DECIMAL(19, 0) * unit_price AS expected_amount,
       total_amount - expected_amount AS difference
FROM current_sales
WHERE difference != 0
