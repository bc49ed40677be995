-- uses: topic_records
SELECT * EXCLUDE (msg_offset, msg_partition, msg_time, msg_value, body)
FROM topic_records
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset, msg_partition) = 1
