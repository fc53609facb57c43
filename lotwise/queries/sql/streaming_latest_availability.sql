SELECT carpark_id, lot_type, date_time, loaded_at, lots_available, total_lots
FROM staged_availability
WHERE carpark_id IS NOT NULL AND lot_type IS NOT NULL AND lots_available IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carpark_id, lot_type
    ORDER BY date_time DESC, loaded_at DESC, lots_available DESC, total_lots DESC NULLS LAST) = 1
