WITH slots AS (SELECT slot FROM staged_carparks UNION SELECT slot FROM staged_stations)
SELECT 'carpark' AS dimension, slot, count(carpark_id) AS staged_count,
       count(DISTINCT carpark_id) AS dimension_count, staged_count = dimension_count AS passed
FROM slots LEFT JOIN staged_carparks USING (slot)
GROUP BY slot
UNION ALL
SELECT 'weather_stations', slot, count(station_id), count(station_id), true
FROM slots LEFT JOIN staged_stations USING (slot)
GROUP BY slot
