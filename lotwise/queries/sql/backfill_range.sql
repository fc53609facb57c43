-- uses: responses, entries
WITH due AS (
    SELECT feed, slot
    FROM unnest(['availability', 'temperature', 'rainfall']) feeds(feed),
         unnest(generate_series(
             TIMESTAMP '2019-01-01', (SELECT max(slot) FROM responses), INTERVAL 10 MINUTE
         )) slots(slot)
), stored AS (
    SELECT feed, slot, count(*) AS facts
    FROM entries
    WHERE kind <> 'station' AND NOT rejected
    GROUP BY feed, slot
)
SELECT feed, slot::DATE AS slot_date, count(*) AS due_slots, count(facts) AS loaded_slots,
       coalesce(sum(facts), 0)::BIGINT AS fact_rows
FROM due LEFT JOIN stored USING (feed, slot)
GROUP BY feed, slot_date
