-- The three staged facts in one shape.
SELECT 'carpark_availability' AS fact, date_time, carpark_id AS entity_id,
       lots_available::DOUBLE AS measure, date_time AS slot, loaded_at
FROM staged_availability
UNION ALL
SELECT 'temperature_events', date_time, station_id, temperature, slot, loaded_at
FROM staged_temperature
UNION ALL
SELECT 'rainfall_events', date_time, station_id, rainfall, slot, loaded_at FROM staged_rainfall
