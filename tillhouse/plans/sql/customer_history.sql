WITH states AS (
    SELECT DISTINCT customer_id, _etl_loaded_at AS valid_from,
           struct_pack(first_name, last_name, email, phone, address, city, state, zip_code,
                       registration_date, loyalty_tier) AS attributes
    FROM customer_staging
),
openings AS (
    SELECT * FROM states
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, attributes.*, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
