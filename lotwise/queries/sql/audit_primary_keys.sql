-- uses: latest_carparks, latest_stations
WITH keyed AS (
    SELECT 'time' AS table_name, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS key_value
    FROM staged_availability
    UNION ALL
    SELECT 'weather_stations', station_id FROM latest_stations
    UNION ALL
    SELECT 'carpark', c.carpark_id
    FROM latest_carparks c
    LEFT JOIN staged_availability a ON a.carpark_id = c.carpark_id AND a.date_time = c.slot
)
SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       count(*) AS row_count
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
