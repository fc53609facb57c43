-- uses: points
SELECT p.carpark_id, method, count(*) AS cases, avg(abs(p.occupancy - e.occupancy)) AS mae,
       sqrt(avg((p.occupancy - e.occupancy) ** 2)) AS rmse
FROM (
    SELECT *, unnest(['hour_ago', 'day_ago', 'week_ago']) AS method, unnest([1, 24, 168]) AS lag
    FROM points
) p
JOIN points e ON e.carpark_id = p.carpark_id AND e.date_time = p.date_time - to_hours(lag)
GROUP BY p.carpark_id, method
