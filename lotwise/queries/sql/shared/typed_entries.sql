-- JSON entries with their values read, and whether a number is unreadable.
-- uses: json_entries
SELECT feed, body, kind, position, nullif(id, '') AS id, nullif(label, '') AS label, date_time,
       numbers[1] AS first_number, numbers[2] AS second_number,
       (coalesce(first_text, '') <> '' AND numbers[1] IS NULL)
           OR (coalesce(second_text, '') <> '' AND numbers[2] IS NULL) AS bad_value
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
                THEN TRY_CAST(left(time_text, 19) AS TIMESTAMP) END AS date_time,
           [CASE WHEN kind = 'lots' AND regexp_full_match(text, ' *[+-]?\d+ *')
                     THEN TRY_CAST(text AS INTEGER)
                 WHEN kind <> 'lots' AND isfinite(TRY_CAST(text AS DOUBLE))
                      AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN [first_text, second_text]] AS numbers
    FROM json_entries
)
