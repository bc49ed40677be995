WITH parsed AS (
    SELECT DISTINCT *, try_cast(msg_value AS JSON) AS body FROM sales_topic
)
SELECT *,
       body ->> 'transaction_id' AS transaction_id,
       try_cast(body ->> 'store_id' AS BIGINT) AS store_id,
       body ->> 'product_id' AS product_id,
       body ->> 'customer_id' AS customer_id,
       try_cast(body ->> 'quantity' AS INTEGER) AS quantity,
       try_cast(body ->> 'unit_price' AS DECIMAL(10, 2)) AS unit_price,
       try_cast(body ->> 'total_amount' AS DECIMAL(10, 2)) AS total_amount,
       try_cast(body ->> 'transaction_date' AS TIMESTAMP)::TIMESTAMPTZ AS transaction_date,
       body ->> 'payment_method' AS payment_method
FROM parsed
