-- Every distinct body that parses, per feed or metric, as JSON.
SELECT feed, body, doc
FROM (
    SELECT feed, body, TRY_CAST(body AS JSON) AS doc
    FROM (SELECT feed, body FROM feed_responses UNION SELECT metric, body FROM weather_day_files)
)
WHERE json_type(doc) = 'OBJECT'
  AND list_has_all(['ARRAY', 'NULL'], CASE feed
        WHEN 'availability' THEN [json_type(doc, '$.items')]
            || json_type(doc, '$.items[*].carpark_data')
            || json_type(doc, '$.items[*].carpark_data[*].carpark_info')
        WHEN 'datastore'
            THEN [json_type(doc, '$.result.fields'), json_type(doc, '$.result.records')]
        ELSE [json_type(doc, '$.items'), json_type(doc, '$.metadata.stations')]
            || json_type(doc, '$.items[*].readings')
      END)
  AND list_has_all(['OBJECT', 'NULL'], CASE feed
        WHEN 'availability' THEN json_type(doc, '$.items[*]')
            || json_type(doc, '$.items[*].carpark_data[*]')
            || json_type(doc, '$.items[*].carpark_data[*].carpark_info[*]')
        WHEN 'datastore' THEN [json_type(doc, '$.result')]
            || json_type(doc, '$.result.fields[*]')
            || json_type(doc, '$.result.records[*]')
        ELSE [json_type(doc, '$.metadata')]
            || json_type(doc, '$.metadata.stations[*]')
            || json_type(doc, '$.metadata.stations[*].location')
            || json_type(doc, '$.items[*]')
            || json_type(doc, '$.items[*].readings[*]')
      END)
