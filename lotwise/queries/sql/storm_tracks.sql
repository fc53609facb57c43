-- uses: station_sites
WITH RECURSIVE wet AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY slot, station_id) AS cell, station_id, slot, north, east,
           max(rainfall) AS rain
    FROM staged_rainfall JOIN station_sites USING (station_id)
    WHERE rainfall > 0
    GROUP BY station_id, slot, north, east
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM (SELECT *, unnest([-10, 0, 10]) AS shift FROM wet) a
    JOIN wet b ON b.slot = a.slot + to_minutes(shift)
    WHERE sqrt((a.north - b.north) ** 2 + (a.east - b.east) ** 2) <= 5000
), reached AS (
    -- A storm's first cell touches no earlier one, so only such cells need to spread.
    SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN touching USING (cell)
)
SELECT min(slot) AS start_slot, arg_min(station_id, cell) AS first_station_id,
       max(slot) AS end_slot, count(DISTINCT station_id) AS stations, count(*) AS cells,
       max(rain) AS peak_rainfall
FROM wet JOIN (SELECT cell, min(origin) AS storm FROM reached GROUP BY cell) USING (cell)
GROUP BY storm
