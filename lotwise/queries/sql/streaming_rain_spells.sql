WITH marked AS (
    SELECT *, CASE WHEN date_time - lag(date_time) OVER series < INTERVAL 30 MINUTE
                   THEN NULL ELSE date_time END AS starts_at
    FROM staged_rainfall
    WHERE station_id IS NOT NULL AND rainfall > 0
    WINDOW series AS (PARTITION BY station_id ORDER BY date_time)
), spells AS (
    SELECT *, max(starts_at) OVER (PARTITION BY station_id ORDER BY date_time) AS start_time
    FROM marked
)
SELECT station_id, start_time, max(date_time) AS end_time, count(DISTINCT date_time) AS wet_times,
       max(rainfall) AS peak_rainfall
FROM spells
GROUP BY station_id, start_time
