-- uses: current_sales
WITH judged AS (
    SELECT date_trunc('month', transaction_date)::DATE AS sale_month, total_amount,
           CASE WHEN store_id IS NULL THEN 'no_store'
                WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
                WHEN product_id IS NULL THEN 'no_product'
                WHEN product_id IN (SELECT product_id FROM products) THEN 'in_fact'
                WHEN lower(trim(product_id, ' '))
                     IN (SELECT lower(trim(product_id, ' ')) FROM products) THEN 'misspelt_product'
                ELSE 'unknown_product' END AS outcome
    FROM current_sales
)
SELECT sale_month, outcome, count(*) AS sale_count, coalesce(sum(total_amount), 0) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY sale_month) AS share
FROM judged
GROUP BY sale_month, outcome
