SELECT date_time, station_id, temperature FROM staged_temperature ORDER BY ALL NULLS LAST LIMIT 5
