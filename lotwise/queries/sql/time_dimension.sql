SELECT date_time, hour(date_time)::INT AS hour, day(date_time)::INT AS day,
       week(date_time)::INT AS week, month(date_time)::INT AS month,
       year(date_time)::INT AS year, dayofweek(date_time)::INT AS weekday
FROM staged_availability
