-- Each response once. `doc` is null unless it has status 200 and a body that parses.
-- uses: documents
SELECT r.*, strptime(r.slot_key, '%Y%m%dT%H%M%S') AS slot, d.doc
FROM (SELECT DISTINCT * FROM feed_responses) r
LEFT JOIN documents d ON d.feed = r.feed AND d.body = r.body AND r.status = 200
