-- uses: current_sales
SELECT * FROM current_sales
