-- uses: car_reports, latest_carparks
WITH days AS (
    SELECT date_time::DATE AS stat_date, carpark_id, count(DISTINCT date_time) AS slots,
           1 - sum(lots_available) / sum(total_lots) AS occupancy
    FROM car_reports
    GROUP BY stat_date, carpark_id
    HAVING slots >= 72
)
SELECT stat_date,
       row_number() OVER (PARTITION BY stat_date ORDER BY occupancy DESC, carpark_id)::INT AS place,
       carpark_id,
       (SELECT min(carpark_location) FROM latest_carparks c WHERE c.carpark_id = days.carpark_id)
           AS carpark_location,
       occupancy, slots
FROM days
QUALIFY place <= 10
