-- uses: current_sales
SELECT transaction_id, store_id, product_id, transaction_date, s.quantity, inventory_id,
       i.quantity AS book_quantity, last_updated AS book_time
FROM current_sales AS s JOIN inventory_staging AS i USING (store_id, product_id)
WHERE s.quantity > 0 AND i.quantity IS NOT NULL AND last_updated < transaction_date
QUALIFY s.quantity > i.quantity AND row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY last_updated DESC, i._etl_loaded_at DESC, inventory_id DESC
) = 1
