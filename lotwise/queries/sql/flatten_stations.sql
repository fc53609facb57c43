-- uses: entries
SELECT slot, area, id AS station_id, label AS station_location,
       first_number AS station_latitude, second_number AS station_longitude
FROM entries
WHERE kind = 'station' AND feed = 'humidity'
