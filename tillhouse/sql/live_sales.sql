-- uses: sales_changes
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, tombstone, coupon_code)
FROM sales_changes
QUALIFY NOT tombstone AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY msg_offset DESC, msg_partition DESC
) = 1
