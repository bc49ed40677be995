-- uses: facts, facts_by_run
-- Each current fact, as written by the first run that saw its version.
SELECT * EXCLUDE (run, _etl_loaded_at)
FROM facts_by_run SEMI JOIN facts USING (transaction_id, _etl_loaded_at)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run) = 1
