SELECT date_time, date_time::DATE AS fact_date, count(*) AS row_count,
       min(carpark_id) AS first_carpark_id, max(carpark_id) AS last_carpark_id,
       sum(lots_available)::BIGINT AS lots_sum
FROM staged_availability
GROUP BY date_time
