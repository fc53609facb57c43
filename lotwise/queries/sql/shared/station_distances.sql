-- Every station as seen from every carpark.
-- uses: carpark_sites, station_sites
SELECT carpark_id, station_id,
       sqrt((c.north - s.north) ** 2 + (c.east - s.east) ** 2) AS distance_m,
       row_number() OVER (PARTITION BY carpark_id ORDER BY distance_m, station_id)::INT AS place
FROM carpark_sites c, station_sites s
