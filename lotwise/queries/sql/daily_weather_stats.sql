-- uses: facts, time_counts
SELECT replace(fact, '_events', '') AS metric, month, day, entity_id AS station_id,
       max(measure) AS max_value, min(measure) AS min_value,
       sum(measure * coalesce(time_rows, 1))
           / sum(coalesce(time_rows, 1)) FILTER (measure IS NOT NULL) AS average_value
FROM facts LEFT JOIN time_counts USING (date_time)
WHERE fact <> 'carpark_availability'
GROUP BY 1, 2, 3, 4
