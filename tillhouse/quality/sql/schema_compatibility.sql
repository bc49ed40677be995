WITH records AS (
    SELECT topic, msg_time, msg_offset, msg_partition,
           list_sort([concat_ws(':', f ->> 'field', f ->> 'type', f ->> 'optional')
                      FOR f IN json_extract(try_cast(msg_value AS JSON), '$.schema.fields[*]')])
               AS fields
    FROM (
        SELECT 'sales_cdc' AS topic, * FROM sales_cdc
        UNION
        SELECT 'inventory_cdc', * FROM inventory_cdc
    )
),
based AS (
    SELECT *, first(fields) OVER (PARTITION BY topic ORDER BY msg_time, msg_offset, msg_partition)
               AS baseline
    FROM records
    WHERE len(fields) > 0
),
compared AS (
    SELECT *, [f FOR f IN fields || baseline IF NOT (f IN fields AND f IN baseline)] AS unshared
    FROM based
)
SELECT topic, array_to_string(fields, ',') AS layout, count(*) AS record_count,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       list_unique([split_part(f, ':', 1) FOR f IN unshared IF f LIKE '%:true']) = len(unshared)
           AS fully_compatible
FROM compared
GROUP BY topic, fields, unshared
