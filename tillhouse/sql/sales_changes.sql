WITH opened AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, msg_value IS NULL AS tombstone,
           try_cast(msg_key AS JSON) ->> '$.payload.transaction_id' AS transaction_id,
           json_extract(try_cast(msg_value AS JSON), '$.payload') AS payload
    FROM sales_cdc
),
unpacked AS (
    SELECT *,
           [('0x' || h)::BIGINT - CASE WHEN h >= '8' THEN 1::BIGINT << 4 * length(h) ELSE 0 END
            FOR h IN [hex(from_base64(payload ->> 'unit_price')),
                      hex(from_base64(payload ->> 'total_amount'))]] AS cents
    FROM opened
    WHERE transaction_id IS NOT NULL AND (tombstone OR json_type(payload) = 'OBJECT')
)
SELECT msg_partition, msg_offset, msg_time, tombstone, transaction_id,
       try_cast(payload ->> 'store_id' AS BIGINT) AS store_id,
       payload ->> 'product_id' AS product_id,
       payload ->> 'customer_id' AS customer_id,
       try_cast(payload ->> 'quantity' AS INTEGER) AS quantity,
       try_cast(cents[1] * 0.01 AS DECIMAL(10, 2)) AS unit_price,
       try_cast(cents[2] * 0.01 AS DECIMAL(10, 2)) AS total_amount,
       epoch_ms(try_cast(payload ->> 'transaction_date' AS BIGINT))::TIMESTAMPTZ
           AS transaction_date,
       payload ->> 'payment_method' AS payment_method,
       payload ->> 'coupon_code' AS coupon_code
FROM unpacked
