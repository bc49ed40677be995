-- uses: closing_stock
SELECT * FROM closing_stock
