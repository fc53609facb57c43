WITH agreed AS (
    SELECT carpark_id, lot_type, date_time, min(total_lots) AS capacity
    FROM staged_availability
    WHERE carpark_id IS NOT NULL AND lot_type IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING count(DISTINCT total_lots) = 1
)
SELECT carpark_id, lot_type, date_time, lag(date_time) OVER series AS previous_time,
       lag(capacity) OVER series AS old_total_lots, capacity AS new_total_lots
FROM agreed
WINDOW series AS (PARTITION BY carpark_id, lot_type ORDER BY date_time)
QUALIFY old_total_lots <> new_total_lots
