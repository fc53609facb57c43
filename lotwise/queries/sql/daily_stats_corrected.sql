SELECT year(date_time)::INT AS year, month(date_time)::INT AS month, day(date_time)::INT AS day,
       carpark_id, max(lots_available) AS max_lots_available,
       min(lots_available) AS min_lots_available, avg(lots_available) AS average_lots_available
FROM staged_availability
GROUP BY 1, 2, 3, 4
