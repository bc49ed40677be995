-- uses: current_deliveries
WITH placed AS (
    SELECT *, received_at IS NOT NULL AND units_received IS NOT NULL AS counted,
           if(received_at >= ordered_at, epoch_us(received_at) - epoch_us(ordered_at), NULL) / 864e8
               AS lead_days
    FROM current_deliveries SEMI JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
    WHERE units_ordered > 0
)
SELECT product_id, count(*) AS order_count, count(*) - count(received_at) AS open_orders,
       avg(lead_days) AS mean_lead_days, stddev_pop(lead_days) AS stddev_lead_days,
       list(lead_days ORDER BY lead_days)[(9 * count(lead_days) + 9) // 10] AS p90_lead_days,
       sum(least(greatest(units_received, 0), units_ordered)) FILTER (counted)
           / sum(units_ordered) FILTER (counted) AS fill_rate
FROM placed
GROUP BY product_id
