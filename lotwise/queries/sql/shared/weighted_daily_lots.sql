-- uses: time_counts
SELECT month, day, carpark_id, max(lots_available) AS max_lots_available,
       min(lots_available) AS min_lots_available,
       (sum(lots_available * time_rows)
            // sum(time_rows) FILTER (lots_available IS NOT NULL))::BIGINT AS average_lots_available
FROM staged_availability JOIN time_counts USING (date_time)
GROUP BY month, day, carpark_id
