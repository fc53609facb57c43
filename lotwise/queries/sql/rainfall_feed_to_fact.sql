-- uses: entries
SELECT date_time, id AS station_id, first_number AS rainfall
FROM entries
WHERE kind = 'reading' AND feed = 'rainfall' AND NOT rejected
