SELECT inventory_id, product_id, store_id, try_cast(quantity AS INTEGER) AS quantity,
       last_updated::TIMESTAMPTZ AS last_updated,
       try_cast(min_stock_level AS INTEGER) AS min_stock_level,
       try_cast(max_stock_level AS INTEGER) AS max_stock_level
FROM oltp_inventory AS i
WHERE greatest(i.quantity, i.min_stock_level, i.max_stock_level, 0) <= 2147483647
  AND least(i.quantity, i.min_stock_level, i.max_stock_level, 0) >= -2147483648
