-- uses: current_sales
WITH paid AS (
    SELECT store_id, transaction_date::DATE AS sale_date, coalesce(total_amount, 0) AS amount,
           lower(trim(payment_method, ' ')) AS method
    FROM current_sales SEMI JOIN stores USING (store_id)
    WHERE transaction_date IS NOT NULL
)
SELECT store_id, sale_date, count(*) AS sale_count,
       sum(if(method = 'credit', amount, 0)) AS credit_amount,
       sum(if(method = 'debit', amount, 0)) AS debit_amount,
       sum(if(method = 'cash', amount, 0)) AS cash_amount,
       sum(if(method = 'mobile', amount, 0)) AS mobile_amount,
       sum(if(method IN ('credit', 'debit', 'cash', 'mobile'), 0, amount)) AS other_amount,
       sum(amount) AS total_amount
FROM paid
GROUP BY ALL
