-- uses: entries
SELECT id AS station_id,
       first(label ORDER BY response_id DESC, position) AS station_location,
       first(first_number ORDER BY response_id DESC, position) AS station_latitude,
       first(second_number ORDER BY response_id DESC, position) AS station_longitude,
       string_agg(DISTINCT feed, ',' ORDER BY feed) AS feeds,
       bool_or(feed = 'humidity') AS in_humidity_feed,
       min(slot) AS first_slot, max(slot) AS last_slot
FROM entries
WHERE kind = 'station' AND id IS NOT NULL
GROUP BY id
