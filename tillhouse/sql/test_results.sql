-- uses: current_sales, current_inventory, facts
WITH stock AS (
    FROM current_inventory SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
),
checks (model, checked_rows, outcome) AS (
    SELECT 'stg_sales', count(*), unnest([
        ('transaction_id', 'unique', count(*) FILTER (copies > 1)),
        ('transaction_id', 'not_null', count(*) - count(transaction_id)),
        ('store_id', 'not_null', count(*) - count(store_id)),
        ('total_amount', 'not_null', count(*) - count(total_amount)),
        ('transaction_date', 'not_null', count(*) - count(transaction_date)),
        ('store_id', 'relationships', count(store_id) FILTER (NOT known_store)),
        ('customer_id', 'relationships', count(customer_id) FILTER (NOT known_customer)),
        ('total_amount', 'between', count(*) FILTER (total_amount <= 0)),
        ('transaction_date', 'between',
         count(*) FILTER (transaction_date NOT BETWEEN '2020-01-01' AND '2024-03-04 02:00:00'))
    ])
    FROM (
        SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies,
               store_id IN (SELECT store_id FROM stores) AS known_store,
               customer_id IN (SELECT customer_id FROM customer_staging) AS known_customer
        FROM current_sales
    )
    UNION ALL
    SELECT 'fact_sales', count(*), unnest([
        ('transaction_id', 'unique', count(*) FILTER (copies > 1)),
        ('transaction_id', 'not_null', count(*) - count(transaction_id)),
        ('transaction_date', 'not_null', count(*) - count(transaction_date)),
        ('gross_profit', 'between', count(*) FILTER (gross_profit < -1000))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM facts)
    UNION ALL
    SELECT 'dim_store_inventory', count(*), unnest([
        ('inventory_id', 'unique', count(*) FILTER (copies > 1)),
        ('inventory_id', 'not_null', count(*) - count(inventory_id)),
        ('current_quantity', 'not_null', count(*) - count(quantity)),
        ('current_quantity', 'between', count(*) FILTER (quantity < 0))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY inventory_id) AS copies FROM stock)
)
SELECT model, outcome[1] AS column_name, outcome[2] AS rule, checked_rows,
       outcome[3] AS failing_rows, failing_rows = 0 AS passed
FROM checks
