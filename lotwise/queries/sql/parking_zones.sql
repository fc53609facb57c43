-- uses: carpark_sites
WITH RECURSIVE hops AS (
    SELECT a.carpark_id, b.carpark_id AS other_id
    FROM carpark_sites a, carpark_sites b
    WHERE sqrt((a.north - b.north) ** 2 + (a.east - b.east) ** 2) <= 300
), reached AS (
    SELECT * FROM hops
    UNION
    SELECT r.carpark_id, h.other_id FROM reached r JOIN hops h ON h.carpark_id = r.other_id
)
SELECT carpark_id, min(other_id) AS zone_id, count(*) AS zone_size,
       (SELECT count(*) - 1 FROM hops WHERE hops.carpark_id = reached.carpark_id) AS neighbours
FROM reached
GROUP BY carpark_id
