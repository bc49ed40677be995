-- uses: reporting_gaps
SELECT * FROM reporting_gaps
