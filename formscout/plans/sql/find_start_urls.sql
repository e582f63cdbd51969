-- Start URLs chosen from each unit-to-search's latest successful call.
WITH latest AS (
    SELECT unit_id, searched_at, payload
    FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY searched_at DESC) AS rn
          FROM search_responses WHERE error IS NULL)
    WHERE rn = 1
), first_link AS (
    SELECT unit_id, searched_at,
           from_json(payload, '{"items":[{"link":"VARCHAR"}]}').items AS items
    FROM latest
), r1 AS (
    SELECT unit_id, searched_at, items[1].link AS link FROM first_link WHERE len(items) >= 1
)
SELECT u.unit_id,
       CASE WHEN u.start_url IS NULL AND u.external_domain IS NULL AND r1.unit_id IS NOT NULL THEN r1.link ELSE u.start_url END AS start_url,
       CASE WHEN u.start_url IS NULL AND u.external_domain IS NULL AND r1.unit_id IS NOT NULL THEN true ELSE u.is_searched END AS is_searched,
       CASE WHEN u.start_url IS NULL AND u.external_domain IS NULL AND r1.unit_id IS NOT NULL THEN r1.searched_at ELSE u.searched_at END AS searched_at
FROM unit_state u LEFT JOIN r1 USING (unit_id)
