-- uses: register_entries, current_batch
SELECT carpark_id, carpark_location, carpark_latitude, carpark_longitude,
       (SELECT sum(total_lots)::BIGINT FROM current_batch b WHERE b.carpark_id = r.carpark_id)
           AS total_lots
FROM register_entries r
WHERE slot = (SELECT max(slot) FROM staged_carparks)
