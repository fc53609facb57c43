-- uses: entries
SELECT feed AS metric, slot, date_time, id AS station_id, first_number AS reading,
       date_diff('second', date_time, slot) AS lag_seconds
FROM entries
WHERE kind = 'reading'
