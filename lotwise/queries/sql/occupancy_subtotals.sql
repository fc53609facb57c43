-- uses: plausible_reports
SELECT grouping(lot_type, weekday, hour)::INT AS level, lot_type, weekday, hour,
       count(*) AS row_count, count(DISTINCT carpark_id) AS carparks,
       1 - sum(lots_available) / sum(total_lots) AS occupancy
FROM (
    SELECT *, dayofweek(date_time)::INT AS weekday, hour(date_time)::INT AS hour
    FROM plausible_reports
)
GROUP BY CUBE (lot_type, weekday, hour)
HAVING count(*) > 0
