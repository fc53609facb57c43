-- uses: station_distances
WITH hourly AS (
    SELECT station_id, date_trunc('hour', date_time) AS hour_start, avg(temperature) AS value
    FROM staged_temperature WHERE temperature BETWEEN 10 AND 45 GROUP BY 1, 2
)
SELECT carpark_id, hour_start, count(*) AS stations,
       weighted_avg(value, 1 / greatest(distance_m, 1) ** 2) AS temperature
FROM station_distances JOIN hourly USING (station_id)
WHERE distance_m <= 5000
GROUP BY carpark_id, hour_start
