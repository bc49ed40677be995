-- uses: facts
WITH points AS (
    SELECT product_category, ln((unit_price * 100)::BIGINT / (list_price * 100)::BIGINT) AS x,
           ln(quantity) AS y
    FROM facts
    WHERE quantity > 0 AND unit_price > 0 AND list_price > 0
),
fits AS (
    SELECT product_category, count(*) AS sale_count,
           CASE WHEN count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
                THEN [regr_slope(y, x), regr_intercept(y, x), regr_r2(y, x)] END AS line
    FROM points
    GROUP BY product_category
)
SELECT product_category, sale_count, line[1] AS elasticity, line[2] AS intercept,
       line[3] AS r_squared
FROM fits
