-- uses: station_distances
WITH warmth AS (
    SELECT station_id, date_time, max(temperature) AS value
    FROM staged_temperature WHERE temperature BETWEEN 10 AND 45 GROUP BY 1, 2
), rain AS (
    SELECT station_id, date_time, max(rainfall) AS value
    FROM staged_rainfall WHERE rainfall >= 0 GROUP BY 1, 2
)
SELECT a.date_time, a.carpark_id, a.lot_type, a.lots_available, home.station_id,
       CASE WHEN a.date_time - w.date_time <= INTERVAL 30 MINUTE THEN w.value END AS temperature,
       CASE WHEN a.date_time - r.date_time <= INTERVAL 30 MINUTE THEN r.value END AS rainfall
FROM staged_availability a
LEFT JOIN station_distances home ON home.carpark_id = a.carpark_id AND home.place = 1
ASOF LEFT JOIN warmth w ON w.station_id = home.station_id AND a.date_time >= w.date_time
ASOF LEFT JOIN rain r ON r.station_id = home.station_id AND a.date_time >= r.date_time
