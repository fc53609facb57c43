-- uses: latest_stations
SELECT station_id, 111000 * (station_latitude + 4) AS north,
       111000 * (station_longitude - 80) AS east
FROM latest_stations
WHERE station_id IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY north, east) = 1
