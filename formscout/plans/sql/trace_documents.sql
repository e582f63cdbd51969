-- Stored documents that the logged links of one run lead to from a unit's start page.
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
log AS (
    SELECT CASE WHEN referring_url LIKE 'b''%''' AND length(referring_url) >= 3 THEN substr(referring_url, 3, length(referring_url) - 3) ELSE referring_url END AS referring_url, url, host, CASE WHEN content_type LIKE 'b''%''' AND length(content_type) >= 3 THEN substr(content_type, 3, length(content_type) - 3) ELSE content_type END AS content_type, run_id
FROM crawl_log
),
back(run_id, url, page, path) AS (
    SELECT DISTINCT l.run_id, l.url, l.url, [l.url] FROM log l WHERE l.url IN (SELECT url FROM download_log)
    UNION
    SELECT b.run_id, b.url, l.referring_url, list_append(b.path, l.referring_url)
    FROM back b JOIN log l ON l.run_id = b.run_id AND l.url = b.page
    WHERE l.referring_url IS NOT NULL AND NOT list_contains(b.path, l.referring_url)
),
start_pages AS (
    SELECT unit_id, start_url AS page FROM unit_state
    UNION
    SELECT u.unit_id, r.cur FROM unit_state u JOIN last r ON r.url = u.start_url WHERE r.error IS NULL AND r.done
),
verdicts AS (
    SELECT d.url, bool_or(contains(lower(array_to_string(t.pages[1:3], chr(12))), 'summary of benefits and coverage')) AS is_match
    FROM download_log d JOIN texts t USING (file_hash) WHERE t.pages IS NOT NULL GROUP BY d.url
)
SELECT s.unit_id, b.url, CAST(min(len(b.path) - 1) AS INTEGER) AS n_steps, any_value(v.is_match) AS is_match
FROM back b
JOIN log l ON l.run_id = b.run_id AND l.url = b.page AND l.referring_url IS NULL
JOIN start_pages s ON s.page = b.page
LEFT JOIN verdicts v ON v.url = b.url
GROUP BY s.unit_id, b.url
