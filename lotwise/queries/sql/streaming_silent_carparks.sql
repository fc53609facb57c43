WITH pauses AS (
    SELECT carpark_id, date_time AS last_seen,
           lead(date_time) OVER (PARTITION BY carpark_id ORDER BY date_time) AS back_at,
           (SELECT max(date_time) FROM staged_availability) AS latest
    FROM staged_availability
    WHERE carpark_id IS NOT NULL AND lots_available IS NOT NULL
)
SELECT carpark_id, last_seen, back_at,
       date_diff('minute', last_seen, coalesce(back_at, latest)) AS silent_minutes
FROM pauses
WHERE silent_minutes > 60
