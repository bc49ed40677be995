-- uses: facts, trading_days
WITH days AS (
    SELECT store_id, sale_date, coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT store_id, day AS sale_date FROM stores, trading_days)
    LEFT JOIN facts USING (store_id, sale_date)
    GROUP BY ALL
)
SELECT d.store_id, d.sale_date, d.revenue,
       sum(e.revenue) FILTER (e.sale_date > d.sale_date - 7) AS revenue_7d,
       sum(e.revenue) FILTER (e.sale_date >= date_trunc('month', d.sale_date)) AS month_to_date,
       max((d.revenue - e.revenue) / e.revenue)
           FILTER (e.sale_date = d.sale_date - 7 AND e.revenue > 0) AS week_change
FROM days AS d JOIN days AS e ON d.store_id = e.store_id AND e.sale_date <= d.sale_date
GROUP BY ALL
