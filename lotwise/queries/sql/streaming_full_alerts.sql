-- uses: points
WITH marked AS (
    SELECT *, free_lots * 20 <= capacity AS is_tight, free_lots * 20 >= capacity * 3 AS is_roomy
    FROM points
), tracked AS (
    SELECT *, coalesce(max(date_time) FILTER (is_tight) OVER earlier, '-infinity')
                  > coalesce(max(date_time) FILTER (is_roomy) OVER earlier, '-infinity') AS is_open
    FROM marked
    WINDOW earlier AS (
        PARTITION BY carpark_id ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT carpark_id, date_time, CASE WHEN is_open THEN 'cleared' ELSE 'raised' END AS alert,
       free_lots, capacity
FROM tracked
WHERE CASE WHEN is_open THEN is_roomy ELSE is_tight END
