-- uses: csv_records
SELECT slot, date_time, fields[2] AS carpark_id, fields[3] AS lot_type,
       numbers[1]::INT AS lots_available, numbers[2]::INT AS total_lots
FROM csv_records
WHERE loaded AND dataset = 'carpark'
