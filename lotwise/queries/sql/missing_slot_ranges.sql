-- uses: facts
WITH missing AS (
    SELECT fact, slot
    FROM unnest(['carpark_availability', 'temperature_events', 'rainfall_events']) names(fact),
         unnest(generate_series(
             TIMESTAMP '2019-01-01', (SELECT max(slot) FROM facts), INTERVAL 10 MINUTE
         )) slots(slot)
    EXCEPT
    SELECT fact, slot FROM facts
), islands AS (
    SELECT *, epoch(slot) / 600 - row_number() OVER (PARTITION BY fact ORDER BY slot) AS island
    FROM missing
)
SELECT fact, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS missing_slots
FROM islands
GROUP BY fact, island
