-- uses: entries
WITH loaded AS (
    SELECT e.*, a.fetched_at FROM entries e JOIN answers a USING (response_id) WHERE NOT rejected
),
hours AS (
    SELECT id AS carpark_id, date_trunc('hour', slot) AS hour_start, count(*) AS reports,
           max(fetched_at) AS loaded_at, 1 - sum(first_number) / sum(second_number) AS occupancy
    FROM loaded
    WHERE kind = 'lots' AND id IS NOT NULL AND label = 'C' AND second_number > 0
      AND first_number BETWEEN 0 AND second_number
    GROUP BY ALL
),
register AS (
    SELECT * FROM loaded WHERE kind = 'record' AND strftime(slot, '%d %H:%M') = '25 03:00'
),
weather AS (
    SELECT date_trunc('hour', date_time) AS hour_start,
           avg(first_number) FILTER (feed = 'temperature' AND first_number BETWEEN 10 AND 45)
               AS mean_temperature,
           avg(first_number) FILTER (feed = 'rainfall' AND first_number >= 0) AS mean_rainfall
    FROM loaded
    WHERE kind = 'reading'
    GROUP BY ALL
)
SELECT h.*,
       (SELECT min(label) FROM register r WHERE r.slot = s.slot AND r.id = h.carpark_id)
           AS carpark_location,
       mean_temperature, mean_rainfall
FROM hours h
ASOF LEFT JOIN (SELECT DISTINCT slot FROM register) s ON h.hour_start >= s.slot
LEFT JOIN weather USING (hour_start)
