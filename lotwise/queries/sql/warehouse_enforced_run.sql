-- uses: entries
WITH fact AS (
    SELECT feed, slot, CASE kind WHEN 'lots' THEN slot ELSE date_time END AS timed_at
    FROM entries
    WHERE kind IN ('lots', 'reading') AND NOT rejected
),
due AS (
    SELECT DISTINCT unnest(['availability', 'temperature', 'rainfall']) AS feed, slot
    FROM (SELECT slot FROM responses WHERE feed IN ('availability', 'temperature', 'rainfall'))
),
counts AS (
    SELECT feed, slot,
           (SELECT count(*) FROM fact f WHERE f.feed = d.feed AND f.slot = d.slot) AS staged_rows,
           (SELECT count(*) FROM fact f
            WHERE f.feed = d.feed AND f.timed_at = d.slot AND f.slot <= f.timed_at) AS fact_rows
    FROM due d
)
SELECT *, staged_rows = fact_rows AS passed,
       bool_and(staged_rows = fact_rows OR slot < '2020-02-01') OVER (ORDER BY slot) AS published
FROM counts
