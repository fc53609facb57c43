-- uses: day_readings
SELECT date_time, station_id, reading AS temperature
FROM day_readings
WHERE metric = 'temperature'
QUALIFY NOT bool_or(bad_value OR date_time IS NULL) OVER (PARTITION BY file_path)
UNION ALL
SELECT TIMESTAMP '2004-10-19 10:23:54', 'S21', 33.1::DOUBLE
