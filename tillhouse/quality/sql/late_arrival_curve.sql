WITH first_seen AS (
    SELECT *, greatest(_etl_loaded_at::DATE - transaction_date::DATE - 1, 0) AS nights_late
    FROM sales_staging
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _etl_loaded_at) = 1
)
SELECT store_id, nights_late, count(*) AS sale_count, coalesce(sum(total_amount), 0) AS revenue,
       sum(count(*)) OVER (PARTITION BY store_id ORDER BY nights_late)
           / sum(count(*)) OVER (PARTITION BY store_id) AS share_known
FROM first_seen
WHERE transaction_date::DATE BETWEEN '2023-11-01' AND '2024-03-03'
GROUP BY store_id, nights_late
