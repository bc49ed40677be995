-- uses: facts
WITH totals AS (
    SELECT product_id, products.product_category, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(sum(total_amount), 0) AS revenue,
           coalesce(sum(facts.gross_profit), 0) AS gross_profit,
           count(DISTINCT customer_id) AS buyer_count, max(transaction_date) AS last_sale
    FROM products LEFT JOIN facts USING (product_id)
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY product_category), 0) AS revenue_share,
       rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS category_rank
FROM totals
