-- uses: entries
WITH register AS (
    SELECT * FROM entries
    WHERE kind = 'record' AND NOT rejected AND strftime(slot, '%d %H:%M') = '25 03:00'
    QUALIFY slot = max(slot) OVER ()
)
SELECT r.id AS carpark_id, r.label AS carpark_location, r.first_number AS carpark_latitude,
       r.second_number AS carpark_longitude, lots.second_number::INT AS total_lots
FROM register r
LEFT JOIN (SELECT * FROM entries WHERE kind = 'lots' AND NOT rejected) lots USING (slot, id)
