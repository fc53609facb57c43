SELECT DISTINCT station_id, r.date_time AS rain_time, rainfall, t.date_time AS temperature_time,
       temperature
FROM staged_rainfall r JOIN staged_temperature t USING (station_id)
WHERE rainfall > 0 AND temperature BETWEEN 10 AND 45
  AND t.date_time BETWEEN r.date_time - INTERVAL 20 MINUTE AND r.date_time + INTERVAL 20 MINUTE
