-- uses: entries
SELECT id AS station_id, label AS station_location, first_number AS station_latitude,
       second_number AS station_longitude
FROM entries
WHERE kind = 'station' AND feed = 'humidity' AND NOT rejected
  AND strftime(slot, '%d %H:%M') = '25 03:00'
QUALIFY slot = max(slot) OVER ()
