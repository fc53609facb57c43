-- uses: points
SELECT carpark_id, dayofweek(date_time)::INT AS weekday, hour(date_time)::INT AS hour,
       count(*) AS points, avg(occupancy) AS mean_occupancy,
       quantile_cont(occupancy, 0.9) AS p90_occupancy, avg((free_lots = 0)::INT) AS full_share
FROM points
GROUP BY 1, 2, 3
