-- uses: current_sales, typed_source_sales
WITH compared AS (
    SELECT transaction_id,
           CASE WHEN w.transaction_id IS NULL THEN 'source_only'
                WHEN s.transaction_id IS NULL THEN 'warehouse_only' ELSE 'different' END AS status,
           concat_ws(',',
               if(s.store_id IS DISTINCT FROM w.store_id, 'store_id', NULL),
               if(s.product_id IS DISTINCT FROM w.product_id, 'product_id', NULL),
               if(s.customer_id IS DISTINCT FROM w.customer_id, 'customer_id', NULL),
               if(s.quantity IS DISTINCT FROM w.quantity, 'quantity', NULL),
               if(s.unit_price IS DISTINCT FROM w.unit_price, 'unit_price', NULL),
               if(s.total_amount IS DISTINCT FROM w.total_amount, 'total_amount', NULL),
               if(s.transaction_date IS DISTINCT FROM w.transaction_date, 'transaction_date', NULL),
               if(s.payment_method IS DISTINCT FROM w.payment_method, 'payment_method', NULL)
           ) AS differing,
           s.total_amount AS source_amount, w.total_amount AS warehouse_amount
    FROM typed_source_sales AS s FULL JOIN current_sales AS w USING (transaction_id)
    WHERE s.transaction_date >= '2024-02-01' OR w.transaction_date >= '2024-02-01'
)
SELECT transaction_id, status, if(status = 'different', differing, NULL) AS differing_columns,
       source_amount, warehouse_amount
FROM compared
WHERE status != 'different' OR differing != ''
