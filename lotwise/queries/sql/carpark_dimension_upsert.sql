-- uses: register_entries
SELECT carpark_id, carpark_location, carpark_latitude, carpark_longitude,
       min(slot) OVER carpark AS first_slot, slot AS last_slot, count(*) OVER carpark AS snapshots,
       slot = (SELECT max(slot) FROM staged_carparks) AS active
FROM register_entries
WINDOW carpark AS (PARTITION BY carpark_id)
QUALIFY slot = max(slot) OVER carpark
