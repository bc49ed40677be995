-- uses: current_customers
SELECT * EXCLUDE (last_updated) FROM current_customers
