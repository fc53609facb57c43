-- uses: car_reports, station_distances
WITH skies AS (
    SELECT station_id, date_trunc('hour', date_time) AS hour_start,
           CASE WHEN bool_or(rainfall > 0) THEN true
                WHEN bool_or(rainfall = 0) THEN false END AS wet
    FROM staged_rainfall
    GROUP BY 1, 2
)
SELECT r.carpark_id, hour(date_time)::INT AS hour,
       count(*) FILTER (wet) AS wet_rows, count(*) FILTER (NOT wet) AS dry_rows,
       1 - sum(lots_available) FILTER (wet) / sum(total_lots) FILTER (wet) AS wet_occupancy,
       1 - sum(lots_available) FILTER (NOT wet) / sum(total_lots) FILTER (NOT wet) AS dry_occupancy
FROM car_reports r
JOIN station_distances home ON home.carpark_id = r.carpark_id AND home.place = 1
JOIN skies ON skies.station_id = home.station_id AND hour_start = date_trunc('hour', date_time)
WHERE wet IS NOT NULL
GROUP BY 1, 2
