SELECT * FROM deliveries
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY _etl_loaded_at DESC) = 1
