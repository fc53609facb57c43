-- uses: entries
WITH fact AS (
    SELECT slot, id AS carpark_id, first_number::INT AS lots,
           count(*) OVER (PARTITION BY slot) AS weight
    FROM entries
    WHERE kind = 'lots' AND NOT rejected
)
SELECT month(slot)::INT AS month, day(slot)::INT AS day, carpark_id,
       max(lots) AS max_lots_available, min(lots) AS min_lots_available,
       (sum(lots * weight) // sum(weight) FILTER (lots IS NOT NULL))::BIGINT
           AS average_lots_available
FROM fact
GROUP BY 1, 2, 3
