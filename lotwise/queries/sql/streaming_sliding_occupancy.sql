-- uses: plausible_reports
SELECT date_time - to_minutes(back) AS period_start, period_start + INTERVAL 1 HOUR AS period_end,
       lot_type, count(*) AS row_count, count(*) FILTER (lots_available = 0) AS full_rows,
       1 - sum(lots_available) / sum(total_lots) AS occupancy
FROM plausible_reports, range(0, 60, 10) steps(back)
GROUP BY period_start, lot_type
