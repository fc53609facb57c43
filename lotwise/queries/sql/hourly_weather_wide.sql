-- uses: day_readings
WITH used AS (
    SELECT DISTINCT metric, station_id, date_time, reading,
           date_trunc('hour', date_time) AS hour_start
    FROM day_readings
    WHERE station_id IS NOT NULL AND date_time IS NOT NULL AND reading <> -99.9
), sectors AS (
    SELECT station_id, hour_start,
           (floor(fmod(reading + 22.5, 360) / 45)::INT + 8) % 8 AS wind_sector
    FROM used
    WHERE metric = 'wind_direction'
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_start ORDER BY count(*) DESC, wind_sector) = 1
)
SELECT station_id, hour_start,
       avg(reading) FILTER (metric = 'temperature') AS temperature,
       sum(reading) FILTER (metric = 'rainfall') AS rainfall,
       avg(reading) FILTER (metric = 'humidity') AS humidity,
       avg(reading) FILTER (metric = 'wind_speed') AS wind_speed,
       wind_sector, count(*) AS readings
FROM used LEFT JOIN sectors USING (station_id, hour_start)
GROUP BY station_id, hour_start, wind_sector
