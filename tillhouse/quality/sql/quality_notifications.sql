-- uses: test_results, load_arrivals, load_volumes, reporting_gaps
-- loaded by: 2024-03-04 02:00:00
WITH findings (check_name, subject, message) AS (
    SELECT 'data_test', concat_ws('.', model, column_name, rule),
           concat(failing_rows, ' of ', checked_rows, ' rows fail.')
    FROM test_results WHERE NOT passed
    UNION ALL
    SELECT 'load_' || status, table_name || ' 2024-03-03',
           concat('The load of 2024-03-03 is ', status, '.')
    FROM load_arrivals WHERE business_day = '2024-03-03' AND status IN ('missing', 'late')
    UNION ALL
    SELECT 'load_volume', 'sales_staging 2024-03-03',
           concat(row_count, ' rows came where ', floor(usual_rows)::BIGINT, ' are usual.')
    FROM load_volumes WHERE load_date = '2024-03-04' AND volume_alert
    UNION ALL
    SELECT 'silent_store', store_id::VARCHAR, 'No sales came for 2024-03-03.'
    FROM reporting_gaps WHERE ongoing
)
SELECT *, TIMESTAMPTZ '2024-03-04 02:00:00' AS raised_at, NULL::TIMESTAMPTZ AS resolved_at
FROM findings
