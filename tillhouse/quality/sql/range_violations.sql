-- uses: current_sales, current_inventory, facts
SELECT 'stg_sales' AS model, 'total_amount' AS column_name, transaction_id AS row_id,
       'low' AS side, total_amount AS number_value, NULL::TIMESTAMPTZ AS time_value
FROM current_sales WHERE total_amount <= 0
UNION ALL
SELECT 'stg_sales', 'transaction_date', transaction_id,
       if(transaction_date < '2020-01-01', 'low', 'high'), NULL, transaction_date
FROM current_sales WHERE transaction_date NOT BETWEEN '2020-01-01' AND '2024-03-04 02:00:00'
UNION ALL
SELECT 'fact_sales', 'gross_profit', transaction_id, 'low', gross_profit, NULL
FROM facts WHERE gross_profit < -1000
UNION ALL
SELECT 'dim_store_inventory', 'current_quantity', inventory_id, 'low', quantity, NULL
FROM current_inventory SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
WHERE quantity < 0
