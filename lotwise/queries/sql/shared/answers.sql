-- The newest valid response to each request.
-- uses: responses
SELECT * FROM responses
WHERE doc IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY feed, area, slot_key, page_no)
