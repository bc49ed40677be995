-- uses: current_sales
SELECT * EXCLUDE (_etl_loaded_at), transaction_date::DATE AS sale_date,
       CASE WHEN store_id IS NULL THEN 'store'
            WHEN total_amount IS NULL OR total_amount <= 0 THEN 'amount'
            WHEN transaction_date IS NULL OR transaction_date < '2020-01-01'
                 OR transaction_date > '2024-03-04 02:00:00' THEN 'date' END AS reject_reason
FROM current_sales
