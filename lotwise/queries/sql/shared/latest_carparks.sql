SELECT * FROM staged_carparks WHERE slot = (SELECT max(slot) FROM staged_carparks)
