-- uses: csv_records
SELECT dataset, slot, fields[1] AS entity_id, fields[2] AS location, numbers[1] AS latitude,
       numbers[2] AS longitude
FROM csv_records
WHERE loaded AND dataset IN ('carpark_info', 'weather_stations_info')
