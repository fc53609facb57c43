-- uses: plausible_reports
SELECT * FROM plausible_reports WHERE carpark_id IS NOT NULL AND lot_type = 'C'
