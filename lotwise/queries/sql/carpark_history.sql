-- uses: register_entries
WITH calendar AS (
    SELECT slot, row_number() OVER (ORDER BY slot) AS number,
           lead(slot) OVER (ORDER BY slot) AS next_slot
    FROM (SELECT DISTINCT slot FROM staged_carparks)
), islands AS (
    SELECT *, number - row_number() OVER (
               PARTITION BY carpark_id, carpark_location, carpark_latitude, carpark_longitude
               ORDER BY slot) AS island
    FROM register_entries JOIN calendar USING (slot)
)
SELECT carpark_id,
       row_number() OVER (PARTITION BY carpark_id ORDER BY min(slot))::INT AS version_no,
       carpark_location, carpark_latitude, carpark_longitude,
       min(slot) AS valid_from, last(next_slot ORDER BY slot) AS valid_to
FROM islands
GROUP BY carpark_id, carpark_location, carpark_latitude, carpark_longitude, island
