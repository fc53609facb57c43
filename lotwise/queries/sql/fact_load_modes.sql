-- uses: facts
SELECT fact, date_time::DATE AS fact_date, count(*) AS row_count, count(measure) AS measure_count,
       count(DISTINCT entity_id) AS distinct_ids, min(measure) AS min_measure,
       max(measure) AS max_measure
FROM facts
GROUP BY fact, fact_date
