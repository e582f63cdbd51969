-- Hosts in search results, with link, unit and rank-1 counts.
WITH cands AS (
    SELECT unit_id, searched_at, CAST(generate_subscripts(j.items, 1) AS INTEGER) AS rank,
           unnest(j.items).link AS link
    FROM (SELECT unit_id, searched_at, from_json(payload, '{"items":[{"link":"VARCHAR"}]}') AS j
          FROM search_responses WHERE error IS NULL)
)
SELECT lower(coalesce(regexp_extract(link, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '')) AS host,
       count(*) AS n_links, count(DISTINCT unit_id) AS n_units,
       count(*) FILTER (WHERE rank = 1) AS n_rank1
FROM cands GROUP BY 1
