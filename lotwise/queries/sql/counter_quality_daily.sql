SELECT date_time::DATE AS stat_date, carpark_id, count(*) AS row_count,
       count(*) FILTER (lots_available IS NULL OR total_lots IS NULL) AS missing_rows,
       count(*) FILTER (lots_available < 0) AS negative_rows,
       count(*) FILTER (lots_available > total_lots) AS over_capacity_rows,
       count(*) FILTER (total_lots <= 0) AS no_capacity_rows,
       count(*) FILTER (loaded_at > date_time + INTERVAL 1 HOUR) AS late_rows,
       count(*) - count(DISTINCT (date_time, lot_type)) AS surplus_rows
FROM staged_availability
GROUP BY stat_date, carpark_id
