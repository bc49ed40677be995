SELECT * REPLACE (
           try_cast(quantity AS INTEGER) AS quantity,
           try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
           try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
           transaction_date::TIMESTAMPTZ AS transaction_date
       ),
       coalesce(s.quantity BETWEEN -2147483648 AND 2147483647, true)
           AND coalesce(abs(s.unit_price) < 99999999.995, true)
           AND coalesce(abs(s.total_amount) < 99999999.995, true) AS fit
FROM oltp_sales AS s
