WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
words AS (
    SELECT is_item, id, len(words) AS size, place, words[place : place + 9] AS ahead
    FROM texts, unnest(range(1, len(words) + 1)) AS places (place)
),
windows AS (
    SELECT DISTINCT id AS item_id, ahead AS phrase
    FROM words
    WHERE is_item AND len(ahead) = least(size, 10)
),
spans AS (
    SELECT id, place, ahead[1:width] AS phrase
    FROM words JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
),
hits AS (
    SELECT id, item_id, unnest(range(place, place + len(phrase))) AS place
    FROM spans JOIN windows USING (phrase)
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
