-- uses: facts
SELECT fact, date_time, entity_id, measure FROM facts WHERE date_time = TIMESTAMP '2019-12-25 03:00'
