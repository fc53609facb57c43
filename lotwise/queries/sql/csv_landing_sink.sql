-- uses: entries
SELECT replace(feed, 'availability', 'carpark') AS dataset, slot,
       dataset || strftime(slot, '_%Y%m%dT%H%M%S.csv') AS landing_name, count(*) AS data_rows
FROM entries
WHERE feed IN ('availability', 'temperature', 'rainfall') AND kind <> 'station'
GROUP BY feed, slot
