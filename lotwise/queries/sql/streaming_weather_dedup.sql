SELECT DISTINCT date_time, station_id, temperature FROM staged_temperature
