-- The versions of well-named files, and whether each is the current one of its path.
SELECT file_id, csv_text, name.dataset, strptime(name.key, '%Y%m%dT%H%M%S') AS slot,
       file_id = max(file_id) OVER (PARTITION BY file_path) AS is_current
FROM (
    SELECT *, regexp_extract(file_path, '([^/]*)_(\d{8}T\d{6})\.csv$', ['dataset', 'key']) AS name
    FROM landing_files
)
WHERE name.dataset
    IN ('carpark', 'temperature', 'rainfall', 'carpark_info', 'weather_stations_info')
