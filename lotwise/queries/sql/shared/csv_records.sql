-- CSV records with their values read and their faults, and whether their file is loaded.
-- uses: csv_fields
SELECT *, is_current AND NOT bool_or(wrong_width OR missing_time OR bad_time OR bad_number)
              OVER (PARTITION BY file_id) AS loaded
FROM (
    SELECT *,
           dataset NOT LIKE '%info' AS timed,
           len(fields) <> CASE WHEN dataset = 'carpark' THEN 5 WHEN timed THEN 3 ELSE 4 END
               AS wrong_width,
           CASE WHEN regexp_full_match(
                    fields[1], '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
                THEN TRY_CAST(left(fields[1], 19) AS TIMESTAMP) END AS date_time,
           CASE WHEN dataset = 'carpark' THEN fields[4:] ELSE fields[3:] END AS texts,
           [CASE WHEN dataset = 'carpark' AND regexp_full_match(text, ' *[+-]?\d+ *')
                     THEN TRY_CAST(text AS INTEGER)
                 WHEN dataset <> 'carpark' AND isfinite(TRY_CAST(text AS DOUBLE))
                      AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN texts] AS numbers,
           timed AND NOT wrong_width AND fields[1] IS NULL AS missing_time,
           timed AND NOT wrong_width AND fields[1] IS NOT NULL AND date_time IS NULL AS bad_time,
           NOT wrong_width AND list_count(numbers) < list_count(texts) AS bad_number
    FROM csv_fields
)
