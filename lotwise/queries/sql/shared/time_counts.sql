-- How many time rows each time has.
SELECT date_time, month(date_time)::INT AS month, day(date_time)::INT AS day, count(*) AS time_rows
FROM staged_availability
GROUP BY date_time
