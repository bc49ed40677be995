WITH cells (table_name, cell) AS (
    SELECT 'sales_staging', unnest([UNPACK((alias(COLUMNS(*)), COLUMNS(*)::VARCHAR))])
    FROM sales_staging
    UNION ALL
    SELECT 'customer_staging', unnest([UNPACK((alias(COLUMNS(*)), COLUMNS(*)::VARCHAR))])
    FROM customer_staging
    UNION ALL
    SELECT 'inventory_staging', unnest([UNPACK((alias(COLUMNS(*)), COLUMNS(*)::VARCHAR))])
    FROM inventory_staging
),
named AS (SELECT table_name, cell[1] AS column_name, cell[2] AS value, 1 AS found FROM cells),
declared (table_name, column_name, kind) AS (
    SELECT 'sales_staging', column_name, column_type FROM (DESCRIBE sales_staging)
    UNION ALL
    SELECT 'customer_staging', column_name, column_type FROM (DESCRIBE customer_staging)
    UNION ALL
    SELECT 'inventory_staging', column_name, column_type FROM (DESCRIBE inventory_staging)
)
SELECT table_name, column_name, count(found) AS row_count, row_count - count(value) AS null_count,
       CASE WHEN kind = 'VARCHAR' THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
       CASE WHEN kind IN ('INTEGER', 'BIGINT', 'DECIMAL(10,2)')
            THEN count(*) FILTER (value LIKE '-%') END AS negative_count,
       count(DISTINCT value) AS distinct_count
FROM declared LEFT JOIN named USING (table_name, column_name)
GROUP BY table_name, column_name, kind
