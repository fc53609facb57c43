-- uses: weighted_daily_lots
SELECT * FROM weighted_daily_lots
