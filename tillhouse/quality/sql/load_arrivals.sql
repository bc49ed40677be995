-- uses: load_arrivals
SELECT * FROM load_arrivals
