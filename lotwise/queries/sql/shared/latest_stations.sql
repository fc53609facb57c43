SELECT * FROM staged_stations WHERE slot = (SELECT max(slot) FROM staged_stations)
