-- uses: entries
SELECT slot AS date_time, id AS carpark_id, first_number::INT AS lots_available
FROM entries
WHERE kind = 'lots' AND NOT rejected
