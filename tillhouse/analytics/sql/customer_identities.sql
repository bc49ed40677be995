-- uses: current_sales, current_customers
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT customer_id, 'email' AS kind,
               translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS value
        FROM current_customers
        UNION ALL
        SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM current_customers
    )
    WHERE value != ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts AS a JOIN contacts AS b USING (kind, value)
),
reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION
    SELECT customer_id, links.other FROM reached JOIN links ON reached.other = links.one
),
people AS (SELECT customer_id, min(other) AS person_id FROM reached GROUP BY ALL),
spend AS (SELECT customer_id, sum(total_amount) AS amount FROM current_sales GROUP BY ALL)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS record_count,
       sum(amount) OVER (PARTITION BY person_id) AS person_spend
FROM people LEFT JOIN spend USING (customer_id)
