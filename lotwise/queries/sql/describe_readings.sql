WITH measured AS (
    SELECT 'temperature' AS measure, temperature AS value FROM staged_temperature
    UNION ALL SELECT 'rainfall', rainfall FROM staged_rainfall
    UNION ALL SELECT 'lots_available', lots_available FROM staged_availability
    UNION ALL SELECT 'total_lots', total_lots FROM staged_availability
    UNION ALL SELECT unnest(['temperature', 'rainfall', 'lots_available', 'total_lots']), NULL
)
SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_dev, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM measured
GROUP BY measure
