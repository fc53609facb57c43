-- The latest load of the slot in which the latest register snapshot was taken.
SELECT * FROM staged_availability
WHERE date_time = (SELECT max(slot) FROM staged_carparks)
QUALIFY loaded_at = max(loaded_at) OVER ()
