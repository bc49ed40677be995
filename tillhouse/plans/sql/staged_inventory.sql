-- uses: current_inventory
SELECT * FROM current_inventory
