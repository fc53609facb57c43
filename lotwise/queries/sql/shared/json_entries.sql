-- Every entry of every document, as text: a time, an id, a label and up to two numbers.
-- uses: documents
SELECT feed, body, 'lots' AS kind, 0 AS position, item ->> 'timestamp' AS time_text,
       carpark ->> 'carpark_number' AS id, lots ->> 'lot_type' AS label,
       lots ->> 'lots_available' AS first_text, lots ->> 'total_lots' AS second_text
FROM documents,
     unnest(json_extract(doc, '$.items[*]')) i(item),
     unnest(json_extract(item, '$.carpark_data[*]')) c(carpark),
     unnest(json_extract(carpark, '$.carpark_info[*]')) l(lots)
WHERE feed = 'availability'
UNION ALL
SELECT feed, body, 'reading', 0, item ->> 'timestamp', reading ->> 'station_id', NULL,
       reading ->> 'value', NULL
FROM documents,
     unnest(json_extract(doc, '$.items[*]')) i(item),
     unnest(json_extract(item, '$.readings[*]')) r(reading)
WHERE feed NOT IN ('availability', 'datastore')
UNION ALL
SELECT feed, body, 'station', position, NULL, station ->> 'id', station ->> 'name',
       station ->> '$.location.latitude', station ->> '$.location.longitude'
FROM documents,
     unnest(json_extract(doc, '$.metadata.stations[*]')) WITH ORDINALITY s(station, position)
WHERE feed NOT IN ('availability', 'datastore')
UNION ALL
SELECT feed, body, 'record', 0, NULL, entry ->> 'car_park_no', entry ->> 'address',
       entry ->> 'y_coord', entry ->> 'x_coord'
FROM documents, unnest(json_extract(doc, '$.result.records[*]')) r(entry)
WHERE feed = 'datastore'
