-- uses: time_counts
SELECT date_time, station_id, temperature, month, day, coalesce(time_rows, 0) AS time_rows
FROM staged_temperature LEFT JOIN time_counts USING (date_time)
