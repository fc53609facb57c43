-- uses: entries
SELECT feed, slot, CASE kind WHEN 'lots' THEN slot ELSE date_time END AS date_time,
       id AS entity_id, first_number AS measure
FROM entries
WHERE feed IN ('availability', 'temperature', 'rainfall') AND kind <> 'station' AND NOT rejected
