-- uses: topic_sales
WITH marked AS (
    SELECT *, transaction_date > INTERVAL 30 MINUTE + lag(transaction_date) OVER (
               PARTITION BY customer_id, store_id ORDER BY transaction_date
           ) AS opens
    FROM topic_sales
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND transaction_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
               PARTITION BY customer_id, store_id ORDER BY transaction_date
           ) AS visit_no
    FROM marked
)
SELECT customer_id, store_id, min(transaction_date) AS visit_start,
       max(transaction_date) AS visit_end, count(*) AS sale_count, sum(total_amount) AS revenue
FROM numbered
GROUP BY customer_id, store_id, visit_no
