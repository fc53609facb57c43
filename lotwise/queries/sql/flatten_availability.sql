-- uses: entries
SELECT slot AS date_time, id AS carpark_id, label AS lot_type,
       first_number::INT AS lots_available, second_number::INT AS total_lots
FROM entries
WHERE kind = 'lots' AND NOT rejected
