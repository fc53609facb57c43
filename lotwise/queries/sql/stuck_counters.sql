WITH readings AS (
    SELECT carpark_id, lot_type, date_time, max(lots_available) AS value
    FROM staged_availability
    WHERE carpark_id IS NOT NULL AND lot_type IS NOT NULL AND lots_available IS NOT NULL
    GROUP BY 1, 2, 3
), marked AS (
    SELECT *, CASE WHEN value = lag(value) OVER series
                    AND date_time - lag(date_time) OVER series <= INTERVAL 30 MINUTE
                   THEN NULL ELSE date_time END AS starts_at
    FROM readings
    WINDOW series AS (PARTITION BY carpark_id, lot_type ORDER BY date_time)
), runs AS (
    SELECT *,
           max(starts_at) OVER (PARTITION BY carpark_id, lot_type ORDER BY date_time) AS first_time
    FROM marked
)
SELECT carpark_id, lot_type, first_time, max(date_time) AS last_time, value AS lots_available,
       count(*) AS slots
FROM runs
GROUP BY carpark_id, lot_type, first_time, value
HAVING value <> 0 AND last_time - first_time >= INTERVAL 6 HOUR
