-- uses: test_results
SELECT * FROM test_results
