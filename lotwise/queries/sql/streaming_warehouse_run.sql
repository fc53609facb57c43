-- uses: entries
WITH fact AS (
    SELECT slot, id, first_number::INT AS lots, second_number::INT AS capacity,
           count(*) OVER (PARTITION BY slot) AS weight
    FROM entries
    WHERE kind = 'lots' AND NOT rejected
),
daily AS (
    SELECT month(slot)::INT AS month, day(slot)::INT AS day, id AS carpark_id,
           max(lots) AS max_lots_available, min(lots) AS min_lots_available,
           (sum(lots * weight) // sum(weight) FILTER (lots IS NOT NULL))::BIGINT
               AS average_lots_available
    FROM fact
    GROUP BY 1, 2, 3
),
register AS (
    SELECT * FROM entries
    WHERE kind = 'record' AND NOT rejected AND strftime(slot, '%d %H:%M') = '25 03:00'
    QUALIFY slot = max(slot) OVER ()
),
details AS (
    SELECT id AS carpark_id, min(label) AS carpark_location, max(capacity) AS total_lots
    FROM register LEFT JOIN fact USING (slot, id)
    GROUP BY id
)
SELECT * FROM daily LEFT JOIN details USING (carpark_id)
