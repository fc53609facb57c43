WITH per_request AS (
    SELECT feed, strptime(slot_key, '%Y%m%dT%H%M%S') AS slot, count(*) AS tries,
           count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
           epoch(min(fetched_at) FILTER (status = 200) - slot) AS delay
    FROM (SELECT DISTINCT * FROM feed_responses)
    GROUP BY feed, area, slot_key, page_no
)
SELECT feed, slot::DATE AS slot_date, count(*) AS requests, sum(tries)::BIGINT AS responses,
       sum(failures)::BIGINT AS failed_responses, count(*) - count(delay) AS unanswered_requests,
       median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM per_request
GROUP BY feed, slot_date
