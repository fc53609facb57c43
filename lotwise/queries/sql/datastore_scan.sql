-- uses: entries
SELECT slot, area, page_no, id AS carpark_id, label AS carpark_location,
       first_number AS carpark_latitude, second_number AS carpark_longitude
FROM entries
WHERE kind = 'record'
