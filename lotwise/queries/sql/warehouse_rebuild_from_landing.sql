-- uses: csv_records
WITH fact AS (
    SELECT dataset, date_time, fields[2] AS id FROM csv_records WHERE loaded AND timed
), snapshot AS (
    SELECT dataset, slot, fields[1] AS id
    FROM csv_records
    WHERE loaded AND NOT timed AND strftime(slot, '%d %H:%M') = '25 03:00'
    QUALIFY slot = max(slot) OVER (PARTITION BY dataset)
)
SELECT 'carpark_availability' AS table_name, count(*) AS row_count,
       count(DISTINCT id) AS distinct_keys
FROM fact WHERE dataset = 'carpark'
UNION ALL
SELECT 'temperature_events', count(*), count(DISTINCT id) FROM fact WHERE dataset = 'temperature'
UNION ALL
SELECT 'rainfall_events', count(*), count(DISTINCT id) FROM fact WHERE dataset = 'rainfall'
UNION ALL
SELECT 'time', count(*), count(DISTINCT date_time) FROM fact WHERE dataset = 'carpark'
UNION ALL
SELECT 'weather_stations', count(id), count(DISTINCT id)
FROM snapshot WHERE dataset = 'weather_stations_info'
UNION ALL
SELECT 'carpark', count(*), count(DISTINCT s.id)
FROM snapshot s LEFT JOIN fact f ON f.dataset = 'carpark' AND f.date_time = s.slot AND f.id = s.id
WHERE s.dataset = 'carpark_info'
