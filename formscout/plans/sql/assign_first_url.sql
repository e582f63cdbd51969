-- Units without a start URL take their newest rank-1 result.
WITH cands AS (
    SELECT unit_id, searched_at, CAST(generate_subscripts(j.items, 1) AS INTEGER) AS rank,
           unnest(j.items).link AS link
    FROM (SELECT unit_id, searched_at, from_json(payload, '{"items":[{"link":"VARCHAR"}]}') AS j
          FROM search_responses WHERE error IS NULL)
),
ranked1 AS (
    SELECT unit_id, link, searched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY searched_at DESC) AS rn
          FROM cands WHERE rank = 1)
    WHERE rn = 1
)
SELECT u.unit_id,
       CASE WHEN u.start_url IS NULL AND r.unit_id IS NOT NULL THEN r.link ELSE u.start_url END AS start_url,
       CASE WHEN u.start_url IS NULL AND r.unit_id IS NOT NULL THEN true ELSE u.is_searched END AS is_searched,
       CASE WHEN u.start_url IS NULL AND r.unit_id IS NOT NULL THEN r.searched_at ELSE u.searched_at END AS searched_at
FROM unit_state u LEFT JOIN ranked1 r USING (unit_id)
