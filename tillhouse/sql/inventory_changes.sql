WITH opened AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, msg_value IS NULL AS tombstone,
           try_cast(msg_key AS JSON) ->> '$.payload.inventory_id' AS inventory_id,
           CASE WHEN inventory_id IS NOT NULL
                THEN json_extract(try_cast(msg_value AS JSON), '$.payload') END AS payload
    FROM inventory_cdc
)
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN inventory_id IS NOT NULL AND tombstone THEN 'delete'
            WHEN json_type(payload) = 'OBJECT' THEN 'upsert'
            ELSE 'malformed' END AS change_type,
       inventory_id,
       payload ->> 'product_id' AS product_id,
       try_cast(payload ->> 'store_id' AS BIGINT) AS store_id,
       try_cast(payload ->> 'quantity' AS INTEGER) AS quantity,
       epoch_ms(try_cast(payload ->> 'last_updated' AS BIGINT))::TIMESTAMPTZ AS last_updated,
       try_cast(payload ->> 'min_stock_level' AS INTEGER) AS min_stock_level,
       try_cast(payload ->> 'max_stock_level' AS INTEGER) AS max_stock_level
FROM opened
