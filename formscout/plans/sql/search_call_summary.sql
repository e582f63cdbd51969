-- Search calls per unit: failed, empty, with links, last call, distinct rank-1 links.
WITH c AS (
    SELECT unit_id, searched_at, error,
           from_json(payload, '{"items":[{"link":"VARCHAR"}]}').items AS items
    FROM search_responses
)
SELECT unit_id,
       count(*) AS n_calls,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_failed,
       count(*) FILTER (WHERE error IS NULL AND coalesce(len(items), 0) = 0) AS n_empty,
       count(*) FILTER (WHERE error IS NULL AND coalesce(len(items), 0) > 0) AS n_with_links,
       max(searched_at) AS last_searched_at,
       count(DISTINCT CASE WHEN error IS NULL THEN items[1].link END) AS n_rank1_links
FROM c GROUP BY unit_id
