WITH RECURSIVE nodes AS (
    SELECT DISTINCT response_id, feed, slot_key, '' AS path, TRY_CAST(body AS JSON) AS node
    FROM feed_responses
    WHERE status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT response_id, feed, slot_key,
           nodes.path || CASE json_type(node) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
           coalesce(child.value, 'null')
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT feed, path[2:] AS json_path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                            WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT response_id) AS responses,
       strptime(min(slot_key), '%Y%m%dT%H%M%S') AS first_slot,
       strptime(max(slot_key), '%Y%m%dT%H%M%S') AS last_slot
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
GROUP BY 1, 2, 3
