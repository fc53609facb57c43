-- uses: car_reports, carpark_sites
SELECT floor(north / 1000)::BIGINT AS cell_north, floor(east / 1000)::BIGINT AS cell_east,
       hour(date_time)::INT AS hour, count(DISTINCT carpark_id) AS carparks,
       count(*) AS row_count, 1 - sum(lots_available) / sum(total_lots) AS occupancy
FROM car_reports JOIN carpark_sites USING (carpark_id)
GROUP BY 1, 2, 3
