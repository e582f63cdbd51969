-- Units whose scrape failed take their newest rank-2 result.
WITH cands AS (
    SELECT unit_id, searched_at, CAST(generate_subscripts(j.items, 1) AS INTEGER) AS rank,
           unnest(j.items).link AS link
    FROM (SELECT unit_id, searched_at, from_json(payload, '{"items":[{"link":"VARCHAR"}]}') AS j
          FROM search_responses WHERE error IS NULL)
), newest AS (
    SELECT unit_id, rank, link
    FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, rank ORDER BY searched_at DESC) AS rn FROM cands)
    WHERE rn = 1
)
SELECT u.unit_id,
       CASE WHEN u.is_scraped = false AND n.unit_id IS NOT NULL THEN n.link ELSE u.start_url END AS start_url
FROM unit_state u LEFT JOIN (SELECT * FROM newest WHERE rank = 2) n USING (unit_id)
