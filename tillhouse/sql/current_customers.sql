SELECT * FROM customer_staging
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _etl_loaded_at DESC) = 1
