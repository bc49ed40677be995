-- uses: sales_changes
SELECT * EXCLUDE (msg_time, tombstone, filed_at), year(filed_at) AS year, month(filed_at) AS month,
       day(filed_at) AS day, hour(filed_at) AS hour
FROM (SELECT *, coalesce(transaction_date, msg_time) AS filed_at FROM sales_changes)
WHERE NOT tombstone
