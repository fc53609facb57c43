-- uses: responses, typed_entries
SELECT response_id, r.feed,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN count(doc) = 0 THEN 'malformed'
            WHEN count(kind) = 0 AND r.feed <> 'availability' THEN 'empty'
            WHEN bool_or(kind = 'reading' AND date_time IS NULL) THEN 'bad_time'
            WHEN bool_or(bad_value) THEN 'bad_value'
            ELSE 'ok' END AS verdict,
       CASE WHEN count(doc) > 0 THEN count(kind) END AS entries
FROM responses r
LEFT JOIN typed_entries e ON e.feed = r.feed AND e.body = r.body AND e.kind <> 'station'
GROUP BY response_id, r.feed, status
