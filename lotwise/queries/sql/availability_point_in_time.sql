WITH listed AS (
    SELECT * FROM staged_carparks
    QUALIFY row_number() OVER (
        PARTITION BY slot, carpark_id
        ORDER BY carpark_latitude NULLS LAST, carpark_longitude NULLS LAST) = 1
)
SELECT a.date_time, a.carpark_id, a.lot_type, a.lots_available, s.slot AS snapshot_slot,
       l.carpark_id IS NOT NULL AS registered, l.carpark_latitude, l.carpark_longitude
FROM staged_availability a
ASOF LEFT JOIN (SELECT DISTINCT slot FROM staged_carparks) s ON a.date_time >= s.slot
LEFT JOIN listed l ON l.slot = s.slot AND l.carpark_id = a.carpark_id
