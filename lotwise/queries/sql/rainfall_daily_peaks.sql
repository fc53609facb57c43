WITH readings AS (
    SELECT station_id, date_time, max(rainfall) AS rain
    FROM staged_rainfall WHERE station_id IS NOT NULL AND rainfall >= 0 GROUP BY 1, 2
), totals AS (
    SELECT r.station_id, r.date_time, r.rain,
           sum(e.rain) FILTER (e.date_time > r.date_time - INTERVAL 1 HOUR) AS last_hour,
           sum(e.rain) AS last_day
    FROM readings r
    JOIN readings e ON e.station_id = r.station_id AND e.date_time <= r.date_time
                   AND e.date_time > r.date_time - INTERVAL 24 HOUR
    GROUP BY 1, 2, 3
)
SELECT station_id, date_time::DATE AS stat_date, sum(rain) AS total_mm,
       max(last_hour) AS peak_1h_mm, max(last_day) AS peak_24h_mm
FROM totals
GROUP BY station_id, stat_date
