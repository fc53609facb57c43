WITH snapshots AS (
    SELECT 'carpark' AS dimension, slot, carpark_id AS entity_id, carpark_location AS location,
           carpark_latitude AS latitude, carpark_longitude AS longitude
    FROM staged_carparks
    UNION ALL
    SELECT 'weather_stations', slot, station_id, station_location, station_latitude,
           station_longitude
    FROM staged_stations
)
SELECT * FROM snapshots
WHERE strftime(slot, '%d %H:%M') = '25 03:00'
QUALIFY slot = max(slot) OVER (PARTITION BY dimension)
    AND (dimension = 'carpark' OR entity_id IS NOT NULL)
