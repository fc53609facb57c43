-- uses: facts
WITH listed AS (
    SELECT true AS is_carpark, carpark_id AS id, slot = max(slot) OVER () AS is_current
    FROM staged_carparks
    UNION ALL
    SELECT false, station_id, slot = max(slot) OVER () FROM staged_stations
), used AS (
    SELECT fact, entity_id AS orphan_id, count(*) AS row_count, min(date_time) AS first_seen,
           max(date_time) AS last_seen
    FROM facts
    WHERE entity_id IS NOT NULL
    GROUP BY fact, entity_id
)
SELECT used.*, count(id) > 0 AS listed_before
FROM used LEFT JOIN listed ON id = orphan_id AND is_carpark = (fact = 'carpark_availability')
GROUP BY ALL
HAVING count(*) FILTER (is_current) = 0
