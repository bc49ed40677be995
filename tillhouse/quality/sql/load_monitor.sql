-- uses: load_volumes
SELECT * FROM load_volumes
