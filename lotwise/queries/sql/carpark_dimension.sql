-- uses: latest_carparks, current_batch
SELECT carpark_id, carpark_location, carpark_latitude, carpark_longitude, total_lots
FROM latest_carparks LEFT JOIN current_batch USING (carpark_id)
