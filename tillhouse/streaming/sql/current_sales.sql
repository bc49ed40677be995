-- uses: live_sales
SELECT * FROM live_sales
