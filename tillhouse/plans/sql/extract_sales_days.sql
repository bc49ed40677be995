-- uses: typed_source_sales
SELECT * EXCLUDE (fit), 2024 AS year, 3 AS month, day(transaction_date) AS day
FROM typed_source_sales
WHERE fit AND transaction_date::DATE BETWEEN '2024-03-02' AND '2024-03-03'
