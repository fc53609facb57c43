-- uses: latest_carparks
SELECT carpark_id, carpark_latitude AS north, carpark_longitude AS east
FROM latest_carparks
WHERE carpark_id IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY carpark_id ORDER BY north, east) = 1
