-- uses: car_reports
SELECT carpark_id, date_time, sum(lots_available)::BIGINT AS free_lots,
       sum(total_lots)::BIGINT AS capacity, 1 - free_lots / capacity AS occupancy
FROM car_reports
GROUP BY carpark_id, date_time
