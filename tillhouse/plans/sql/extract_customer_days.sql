SELECT * REPLACE (
           registration_date::TIMESTAMPTZ AS registration_date,
           last_updated::TIMESTAMPTZ AS last_updated
       ),
       last_updated::DATE AS extract_day
FROM oltp_customers
WHERE extract_day BETWEEN '2024-03-01' AND '2024-03-03'
