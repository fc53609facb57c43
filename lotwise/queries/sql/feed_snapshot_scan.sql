-- uses: responses
SELECT feed, area, slot, page_no, strftime(slot, '%Y-%m-%dT%H:%M:%S') AS request_time,
       count(*) AS responses,
       max(response_id) FILTER (doc IS NOT NULL) AS response_id,
       arg_max(body, response_id) FILTER (doc IS NOT NULL) AS body
FROM responses
GROUP BY feed, area, slot, page_no
