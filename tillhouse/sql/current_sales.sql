SELECT * FROM sales_staging
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _etl_loaded_at DESC) = 1
