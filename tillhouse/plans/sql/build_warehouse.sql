-- uses: current_sales, current_customers, current_inventory, facts, test_results
WITH sizes (model, row_count, control_total) AS (
    SELECT 'stg_sales', count(*), sum(total_amount) FROM current_sales
    UNION ALL
    SELECT 'stg_customers', count(*), NULL FROM current_customers
    UNION ALL
    SELECT 'stg_inventory', count(*), sum(quantity)::BIGINT FROM current_inventory
    UNION ALL
    SELECT 'int_customer_profile', (SELECT count(*) FROM current_customers), sum(total_amount)
    FROM current_sales SEMI JOIN current_customers USING (customer_id)
    UNION ALL
    SELECT 'fact_sales', count(*), sum(gross_profit) FROM facts
    UNION ALL
    SELECT 'dim_store_inventory', count(*), sum(quantity)::BIGINT
    FROM current_inventory SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
)
SELECT sizes.*, count(passed)::INTEGER AS tests_run,
       (count(*) FILTER (NOT passed))::INTEGER AS tests_failed
FROM sizes LEFT JOIN test_results USING (model)
GROUP BY ALL
