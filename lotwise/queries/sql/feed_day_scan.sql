-- uses: day_readings
SELECT metric, date_time, station_id, reading FROM day_readings
