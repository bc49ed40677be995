-- uses: current_sales, trading_days
WITH silent AS (
    SELECT store_id, day FROM stores, trading_days
    EXCEPT
    SELECT store_id, transaction_date::DATE FROM current_sales
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY store_id ORDER BY day))::INTEGER AS run
    FROM silent
)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days,
       gap_end = DATE '2024-03-03' AS ongoing
FROM runs
GROUP BY store_id, run
