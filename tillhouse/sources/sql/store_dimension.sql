WITH split AS (
    SELECT line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM store_location_lines
),
locations AS (
    SELECT try_cast(f[1] AS BIGINT) AS store_id, f[2] AS city, f[3] AS state, f[4] AS zip_code,
           try_cast(f[5] AS DOUBLE) AS latitude, try_cast(f[6] AS DOUBLE) AS longitude
    FROM split
    WHERE len(f) = 6
      AND (f[5] IS NULL OR latitude IS NOT NULL) AND (f[6] IS NULL OR longitude IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY line_no DESC) = 1
)
SELECT * FROM stores LEFT JOIN locations USING (store_id)
