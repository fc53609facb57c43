-- uses: station_distances
SELECT carpark_id, place, station_id, distance_m FROM station_distances WHERE place <= 3
