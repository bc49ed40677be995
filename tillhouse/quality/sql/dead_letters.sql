-- uses: topic_records
WITH checked AS (
    SELECT *, concat_ws(',',
        if(store_id IS NULL AND (body ->> 'store_id') IS NOT NULL, 'store_id', NULL),
        if(quantity IS NULL AND (body ->> 'quantity') IS NOT NULL, 'quantity', NULL),
        if(unit_price IS NULL AND (body ->> 'unit_price') IS NOT NULL, 'unit_price', NULL),
        if(total_amount IS NULL AND (body ->> 'total_amount') IS NOT NULL, 'total_amount', NULL),
        if(transaction_date IS NULL AND (body ->> 'transaction_date') IS NOT NULL,
           'transaction_date', NULL)
    ) AS spoiled
    FROM topic_records
)
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN transaction_id IS NULL THEN 'no_id'
            WHEN spoiled != '' THEN 'bad_field' END AS reason,
       if(reason = 'bad_field', spoiled, NULL) AS bad_fields, msg_value
FROM checked
WHERE reason IS NOT NULL
