-- uses: topic_records
WITH spread AS (
    SELECT transaction_id, unnest(range(12)) AS step,
           time_bucket(INTERVAL 5 MINUTE, msg_time) AS latest_start,
           floor((epoch_us(msg_time) - epoch_us(transaction_date)) / 1e6)::BIGINT AS delay
    FROM topic_records
)
SELECT latest_start - step * INTERVAL 5 MINUTE AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS record_count,
       count(*) FILTER (transaction_id IS NULL) AS unreadable_count,
       count(transaction_id) FILTER (delay > 3600) AS late_count,
       max(delay) FILTER (transaction_id IS NOT NULL) AS max_delay_seconds
FROM spread
GROUP BY window_start
