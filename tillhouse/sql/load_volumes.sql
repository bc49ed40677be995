WITH loaded AS (
    SELECT *, _etl_loaded_at::DATE AS load_date,
           min(load_date) OVER (PARTITION BY transaction_id) AS first_date
    FROM sales_staging
),
days AS (
    SELECT load_date, count(*) AS row_count,
           count(DISTINCT transaction_id) FILTER (first_date = load_date) AS new_ids,
           count(DISTINCT transaction_id) FILTER (first_date < load_date) AS reloaded_ids,
           count(*) FILTER (transaction_date::DATE <= load_date - 2) AS late_rows,
           count(*) FILTER (store_id IS NULL OR total_amount IS NULL OR transaction_date IS NULL)
               AS incomplete_rows
    FROM loaded
    GROUP BY load_date
)
SELECT *,
       avg(row_count) OVER (
           ORDER BY load_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       ) AS usual_rows,
       coalesce(row_count < 0.5 * usual_rows OR row_count > 1.5 * usual_rows, false) AS volume_alert
FROM days
