-- The readings of each day document that parses.
-- uses: typed_entries
SELECT file_path, metric, date_time, id AS station_id, first_number AS reading, bad_value
FROM weather_day_files f JOIN typed_entries e ON e.feed = f.metric AND e.body = f.body
WHERE kind = 'reading'
