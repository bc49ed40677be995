-- uses: purchases
WITH bought AS (
    SELECT customer_id, total_amount, date_trunc('week', sale_date)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM purchases
    WHERE sale_date BETWEEN '2023-11-01' AND '2024-03-03'
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range((DATE '2024-02-26' - cohort_week) // 7 + 1))::INTEGER AS weeks_since
    FROM cohorts
)
SELECT grid.cohort_week, weeks_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(total_amount), 0) AS revenue, active_customers / cohort_size AS retention
FROM grid
LEFT JOIN bought
       ON bought.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_since
GROUP BY 1, 2, 3
