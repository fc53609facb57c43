-- uses: csv_records
SELECT date_time, fields[2] AS station_id,
       CASE dataset WHEN 'temperature' THEN numbers[1] END AS temperature,
       CASE dataset WHEN 'rainfall' THEN numbers[1] END AS rainfall
FROM csv_records
WHERE loaded AND dataset IN ('temperature', 'rainfall')
