-- uses: answers
SELECT nullif(field ->> 'id', '') AS field_id, nullif(field ->> 'type', '') AS field_type,
       count(DISTINCT response_id) AS pages, min(slot) AS first_slot, max(slot) AS last_slot
FROM answers, unnest(json_extract(doc, '$.result.fields[*]')) fields(field)
WHERE feed = 'datastore'
GROUP BY field_id, field_type
