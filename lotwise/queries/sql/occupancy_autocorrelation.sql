-- uses: points
SELECT p.carpark_id, lag_minutes, count(*) AS pairs,
       CASE WHEN count(*) >= 30 AND count(DISTINCT p.occupancy) > 1
             AND count(DISTINCT e.occupancy) > 1
            THEN corr(p.occupancy, e.occupancy) END AS correlation
FROM (SELECT *, unnest([10, 60, 1440, 10080]) AS lag_minutes FROM points) p
JOIN points e ON e.carpark_id = p.carpark_id AND e.date_time = p.date_time - to_minutes(lag_minutes)
GROUP BY p.carpark_id, lag_minutes
