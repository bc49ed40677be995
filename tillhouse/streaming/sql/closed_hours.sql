-- uses: topic_records
WITH on_time AS (
    SELECT DISTINCT * EXCLUDE (msg_offset, msg_partition, msg_time, msg_value, body)
    FROM topic_records
    WHERE transaction_id IS NOT NULL
      AND msg_time BETWEEN transaction_date AND transaction_date + INTERVAL 1 HOUR
)
SELECT date_trunc('hour', transaction_date) AS sale_hour, store_id, count(*) AS sale_count,
       sum(quantity)::BIGINT AS units_sold, sum(total_amount) AS revenue
FROM on_time
WHERE sale_hour + INTERVAL 2 HOUR <= (SELECT max(transaction_date) FROM on_time)
GROUP BY ALL
