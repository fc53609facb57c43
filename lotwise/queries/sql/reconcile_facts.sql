-- uses: facts
WITH loads AS (SELECT fact, slot, loaded_at, count(*) AS staged_rows FROM facts GROUP BY 1, 2, 3)
SELECT l.fact, l.slot, l.loaded_at, staged_rows, count(f.fact) AS fact_rows,
       staged_rows = count(f.fact) AS passed
FROM loads l
LEFT JOIN facts f ON f.fact = l.fact AND f.date_time = l.slot AND f.loaded_at <= l.loaded_at
GROUP BY 1, 2, 3, 4
