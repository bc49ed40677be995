-- uses: facts_by_run
SELECT * EXCLUDE (run, _etl_loaded_at) FROM facts_by_run WHERE run = 3
