-- uses: inventory_changes
SELECT * FROM inventory_changes
