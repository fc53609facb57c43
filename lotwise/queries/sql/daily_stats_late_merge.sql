SELECT date_time::DATE AS stat_date, carpark_id, lot_type, count(*) AS row_count,
       max(lots_available) AS max_lots_available, min(lots_available) AS min_lots_available,
       avg(lots_available) AS average_lots_available,
       CASE WHEN max(loaded_at) < TIMESTAMP '2020-01-01' THEN 'kept'
            WHEN min(loaded_at) >= TIMESTAMP '2020-01-01' THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM staged_availability
GROUP BY 1, 2, 3
