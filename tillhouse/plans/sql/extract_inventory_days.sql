-- uses: fit_source_inventory
SELECT *, 2024 AS year, month(last_updated) AS month, last_updated::DATE AS extract_day
FROM fit_source_inventory
WHERE extract_day BETWEEN '2024-02-29' AND '2024-03-02'
