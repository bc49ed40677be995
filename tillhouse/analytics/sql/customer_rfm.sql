-- uses: purchases
WITH habits AS (
    SELECT customer_id, DATE '2024-03-04' - max(sale_date) AS recency_days,
           count(DISTINCT sale_date) AS frequency, sum(total_amount) AS spend
    FROM purchases
    WHERE sale_date < '2024-03-04'
    GROUP BY ALL
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM habits
