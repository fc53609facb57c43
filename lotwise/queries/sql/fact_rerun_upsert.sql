SELECT * FROM staged_availability
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY date_time, carpark_id, lot_type)
