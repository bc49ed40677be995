-- uses: facts
WITH revenues AS (
    SELECT product_id, coalesce(sum(total_amount), 0) AS revenue
    FROM products LEFT JOIN facts USING (product_id)
    GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS running,
           sum(revenue) OVER () AS total
    FROM revenues
    WHERE revenue > 0
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, running / total AS cumulative_share,
       CASE WHEN running - revenue < 0.8 * total THEN 'A'
            WHEN running - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM revenues LEFT JOIN ranked USING (product_id)
