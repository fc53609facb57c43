-- uses: points, carpark_sites
WITH walks AS (
    SELECT a.carpark_id, b.carpark_id AS other_id,
           sqrt((a.north - b.north) ** 2 + (a.east - b.east) ** 2) AS distance
    FROM carpark_sites a, carpark_sites b
    WHERE a.carpark_id <> b.carpark_id AND distance <= 500
), choices AS (
    SELECT walks.*, p.date_time, p.free_lots AS room
    FROM walks JOIN points p ON p.carpark_id = other_id AND p.free_lots > 0
)
SELECT carpark_id, date_time, count(other_id) AS options,
       first(other_id ORDER BY distance, other_id) AS alternative_id, min(distance) AS distance_m,
       first(room ORDER BY distance, other_id) AS free_lots
FROM points JOIN carpark_sites USING (carpark_id) LEFT JOIN choices USING (carpark_id, date_time)
WHERE points.free_lots = 0
GROUP BY carpark_id, date_time
