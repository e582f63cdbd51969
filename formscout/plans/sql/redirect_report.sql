-- Redirect chains per host: how many, ending at documents, broken, longest.
WITH RECURSIVE first AS (
    SELECT url, any_value(status) AS status, any_value(headers['location']) AS loc
    FROM responses WHERE attempt = 1 GROUP BY url
), walk(url, cur, status, loc, hops, seen, error, done) AS (
    SELECT url, url, status, loc, 0, [url], CAST(NULL AS VARCHAR),
           NOT (status IN (301, 302, 303, 307, 308) AND loc IS NOT NULL)
    FROM first
    UNION ALL
    SELECT w.url,
           nxt.target,
           f.status, f.loc,
           w.hops + CASE WHEN list_contains(w.seen, nxt.target) OR f.url IS NULL THEN 0 ELSE 1 END,
           list_append(w.seen, nxt.target),
           CASE WHEN list_contains(w.seen, nxt.target) THEN 'loop' WHEN f.url IS NULL THEN 'missing' END,
           list_contains(w.seen, nxt.target) OR f.url IS NULL
             OR NOT (f.status IN (301, 302, 303, 307, 308) AND f.loc IS NOT NULL)
    FROM walk w
    CROSS JOIN LATERAL (SELECT CASE
            WHEN regexp_matches(w.loc, '^[A-Za-z][A-Za-z0-9+.\-]*:') THEN w.loc
            WHEN starts_with(w.loc, '//') THEN regexp_extract(w.cur, '^([A-Za-z][A-Za-z0-9+.\-]*:)', 1) || w.loc
            WHEN starts_with(w.loc, '/') THEN regexp_extract(w.cur, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)', 1) || w.loc
            ELSE regexp_extract(w.cur, '^([^?#]*/)', 1) || w.loc END AS target) nxt
    LEFT JOIN first f ON f.url = nxt.target
    WHERE NOT w.done AND w.hops < 5 AND w.error IS NULL
), last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY len(seen) DESC) AS rn FROM walk) WHERE rn = 1
),
resolved AS (
    SELECT l.url, l.hops,
           CASE WHEN l.error IS NULL AND l.done THEN l.status END AS final_status,
           CASE WHEN l.error IS NOT NULL THEN l.error WHEN NOT l.done THEN 'too_many_redirects' END AS error,
           f.ct
    FROM last l LEFT JOIN (SELECT url, any_value(headers['content-type']) AS ct FROM responses WHERE attempt = 1 GROUP BY url) f
         ON f.url = l.cur AND l.error IS NULL
)
SELECT coalesce(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host,
       count(*) AS n_redirects,
       count(*) FILTER (WHERE final_status = 200 AND coalesce(contains(lower(ct), 'pdf'), false)) AS n_to_documents,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_broken,
       CAST(max(hops) AS INTEGER) AS max_hops
FROM resolved WHERE hops > 0 OR error IS NOT NULL
GROUP BY 1
