-- uses: store_days
SELECT * FROM store_days
