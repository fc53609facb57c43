-- uses: entries
SELECT date_time, id AS station_id, first_number AS temperature
FROM entries
WHERE kind = 'reading' AND feed = 'temperature' AND NOT rejected
