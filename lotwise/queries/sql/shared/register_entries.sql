-- One record per snapshot and id.
SELECT * FROM staged_carparks
WHERE carpark_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY slot, carpark_id
    ORDER BY carpark_location NULLS LAST, carpark_latitude NULLS LAST, carpark_longitude NULLS LAST
) = 1
