-- uses: points
WITH marked AS (
    SELECT *, lead(date_time) OVER series AS next_time,
           CASE WHEN lag(free_lots) OVER series = 0
                 AND date_time - lag(date_time) OVER series <= INTERVAL 30 MINUTE
                THEN NULL ELSE date_time END AS starts_at
    FROM points
    WINDOW series AS (PARTITION BY carpark_id ORDER BY date_time)
), episodes AS (
    SELECT *, max(starts_at) OVER (PARTITION BY carpark_id ORDER BY date_time) AS start_time
    FROM marked
    WHERE free_lots = 0
)
SELECT carpark_id, start_time, max(date_time) AS end_time, count(*) AS points,
       last(CASE WHEN next_time - date_time <= INTERVAL 30 MINUTE THEN next_time END
            ORDER BY date_time) AS freed_at
FROM episodes
GROUP BY carpark_id, start_time
