SELECT * FROM inventory_staging
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY _etl_loaded_at DESC) = 1
