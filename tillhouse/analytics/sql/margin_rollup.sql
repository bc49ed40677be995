-- uses: facts
WITH levelled AS (
    SELECT *, unnest(['total', 'region', 'store', 'category', 'region_category', 'store_category'])
               AS grain
    FROM facts
    WHERE sale_date IS NOT NULL
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, grain,
       if(grain LIKE 'region%' OR grain LIKE 'store%', region, NULL) AS region,
       if(grain LIKE 'store%', store_id, NULL) AS store_id,
       if(grain LIKE '%category', product_category, NULL) AS product_category,
       count(*) AS sale_count, sum(total_amount) AS revenue, sum(gross_profit) AS gross_profit,
       sum(gross_profit) / nullif(sum(total_amount) FILTER (gross_profit IS NOT NULL), 0) AS margin
FROM levelled
GROUP BY 1, 2, 3, 4, 5
