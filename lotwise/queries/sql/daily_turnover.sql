-- uses: points
WITH steps AS (
    SELECT p.carpark_id, p.date_time, p.free_lots - e.free_lots AS change
    FROM points p
    JOIN points e ON e.carpark_id = p.carpark_id AND e.capacity = p.capacity
                 AND e.date_time = p.date_time - INTERVAL 10 MINUTE
)
SELECT carpark_id, date_time::DATE AS stat_date, count(*) AS step_count,
       sum(greatest(-change, 0))::BIGINT AS arrivals,
       sum(greatest(change, 0))::BIGINT AS departures,
       first(date_time ORDER BY change, date_time) FILTER (change < 0) AS busiest_time
FROM steps
GROUP BY carpark_id, stat_date
