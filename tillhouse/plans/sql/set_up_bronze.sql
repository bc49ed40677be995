-- uses: typed_source_sales, fit_source_inventory
SELECT 'sales' AS table_name, year(transaction_date) AS year, month(transaction_date) AS month,
       day(transaction_date) AS day, count(*) AS row_count, sum(total_amount) AS control_total
FROM typed_source_sales WHERE fit GROUP BY ALL
UNION ALL
SELECT 'customer', NULL, NULL, NULL, count(*), NULL FROM oltp_customers HAVING count(*) > 0
UNION ALL
SELECT 'inventory', year(last_updated), month(last_updated), NULL, count(*), sum(quantity)::BIGINT
FROM fit_source_inventory GROUP BY ALL
