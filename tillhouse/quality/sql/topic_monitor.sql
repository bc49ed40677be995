WITH records AS (
    SELECT *, count(*) AS deliveries
    FROM (
        SELECT 'sales_topic' AS topic, * FROM sales_topic
        UNION ALL
        SELECT 'sales_cdc', * EXCLUDE (msg_key) FROM sales_cdc
        UNION ALL
        SELECT 'inventory_cdc', * EXCLUDE (msg_key) FROM inventory_cdc
    )
    GROUP BY ALL
)
SELECT topic, msg_partition, count(*) AS record_count,
       sum(deliveries - 1)::BIGINT AS repeated_rows, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - record_count AS missing_offsets,
       count(*) FILTER (msg_value IS NULL) AS null_values,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes, max(msg_time) AS latest_time
FROM records
GROUP BY topic, msg_partition
