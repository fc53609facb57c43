-- The entries of each answer, and whether their list is rejected whole.
-- uses: answers, typed_entries
SELECT a.response_id, a.area, a.page_no, a.slot, e.* EXCLUDE (body),
       bool_or(bad_value
               OR (kind = 'reading' AND date_time IS NULL)
               OR (kind = 'station' AND id IS NULL))
           OVER (PARTITION BY response_id, kind) AS rejected
FROM answers a JOIN typed_entries e ON e.feed = a.feed AND e.body = a.body
