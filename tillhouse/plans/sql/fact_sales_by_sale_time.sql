-- uses: facts_by_run
WITH marks AS (
    SELECT max(transaction_date) FILTER (run = 1) AS after_first,
           max(transaction_date) FILTER (run <= 2) AS after_second
    FROM facts_by_run
),
marked AS (
    SELECT facts_by_run.*, [NULL, after_first, after_second][run] AS mark FROM facts_by_run, marks
)
SELECT * EXCLUDE (run, _etl_loaded_at, mark)
FROM marked
WHERE mark IS NULL OR transaction_date > mark
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run DESC) = 1
