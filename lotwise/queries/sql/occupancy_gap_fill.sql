-- uses: points
WITH gaps AS (
    SELECT *, date_diff('minute', date_time, lead(date_time) OVER series) AS gap,
           lead(occupancy) OVER series AS next_occupancy
    FROM points
    WINDOW series AS (PARTITION BY carpark_id ORDER BY date_time)
)
SELECT carpark_id, date_time, occupancy, false AS filled FROM points
UNION ALL
SELECT carpark_id, date_time + to_minutes(step),
       occupancy + (next_occupancy - occupancy) * step / gap, true
FROM gaps JOIN range(10, 60, 10) steps(step) ON step < gap
WHERE gap <= 60
