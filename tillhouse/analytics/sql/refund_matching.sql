-- uses: current_sales
SELECT r.transaction_id AS refund_id, r.total_amount AS refund_amount,
       p.transaction_id AS purchase_id, p.total_amount AS purchase_amount,
       r.transaction_date::DATE - p.transaction_date::DATE AS days_to_refund,
       r.total_amount + p.total_amount < 0 AS exceeds_purchase
FROM current_sales AS r
LEFT JOIN (FROM current_sales WHERE total_amount > 0) AS p
       ON r.customer_id = p.customer_id AND r.product_id = p.product_id AND r.store_id = p.store_id
      AND p.transaction_date < r.transaction_date
      AND p.transaction_date >= r.transaction_date - INTERVAL 720 HOUR
WHERE r.total_amount < 0
QUALIFY row_number() OVER (
    PARTITION BY r.transaction_id ORDER BY p.transaction_date DESC, p.transaction_id
) = 1
