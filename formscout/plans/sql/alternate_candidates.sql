-- Search results of units left unscraped.
WITH cands AS (
    SELECT unit_id, searched_at, CAST(generate_subscripts(j.items, 1) AS INTEGER) AS rank,
           unnest(j.items).link AS link
    FROM (SELECT unit_id, searched_at, from_json(payload, '{"items":[{"link":"VARCHAR"}]}') AS j
          FROM search_responses WHERE error IS NULL)
),
names AS (SELECT unit_id, min(name) AS name FROM unit_state GROUP BY unit_id)
SELECT c.unit_id, c.searched_at, c.rank, c.link AS start_url, n.name
FROM cands c LEFT JOIN names n USING (unit_id)
WHERE c.unit_id IN (SELECT unit_id FROM unit_state WHERE is_scraped = false)
