SELECT * FROM staged_availability WHERE total_lots > 0 AND lots_available BETWEEN 0 AND total_lots
